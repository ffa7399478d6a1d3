"""Streaming readers with the tables' declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelscope.sources.tables import SCHEMAS


def read_stream(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream table ``name`` from ``base_dir`` as files arrive, in file order.

    The table may be a folder of files or a single file, in any store that
    Spark reads. A pattern that only this name fits leaves it to Spark to find
    out which.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base_dir}/{name}[.]parquet")

"""Schemas of the provider-network tables and a typed Parquet reader.

Every table is read with its declared schema rather than an inferred one, so a
file written with a drifting type fails loudly instead of silently changing a
report's types. Readers select only the columns a job needs; Catalyst prunes
the rest from the Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DateType()
_F = T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_MEASURES = [
    f"{stem}_{family}{suffix}"
    for stem in ("net_booked_appointments", "net_initial_booked_appointments", "net_total_appointments")
    for family, suffix in (
        ("medication", "_p"),
        ("therapy", "_p"),
        ("medication", ""),
        ("therapy", ""),
    )
]

SCHEMAS: dict[str, T.StructType] = {
    # One row per week, provider and city; market columns repeat on each row.
    "provider_weekly": _schema(
        ("reporting_week_ending", _D),
        ("reporting_week_ending_table_max", _D),
        ("doctor_user_id", _S),
        ("doctor_id", _L),
        ("doctor_type", _S),
        ("full_name", _S),
        ("reporting_city", _S),
        *[(m, _L) for m in _MEASURES],
    ),
    # One row per delivered line of a weekly load of provider_weekly.
    "provider_weekly_loads": _schema(
        ("load_number", _L),
        ("line_id", _L),
        ("reporting_week_ending", _D),
        ("reporting_week_ending_table_max", _D),
        ("doctor_user_id", _S),
        ("doctor_id", _L),
        ("doctor_type", _S),
        ("full_name", _S),
        ("reporting_city", _S),
        *[(m, _L) for m in _MEASURES],
    ),
    # One row per listed provider.
    "provider_roster": _schema(
        ("doctor_id", _L),
        ("doctor_type", _S),
        ("first_name", _S),
        ("last_name", _S),
        ("specialty_final", _S),
        ("practice_state", _S),
        ("listed_on", _D),
    ),
    # Quarter-hour slot counts per week and provider.
    "slot_capacity": _schema(
        ("reporting_week_ending", _D),
        ("doctor_id", _L),
        ("doctor_type", _S),
        ("doctor_accepting_new_patients", _S),
        ("booked_appointments", _L),
        ("available_appointments", _L),
        ("total_appointments", _L),
    ),
    # One row per schedule view event; re-delivered copies share view_id.
    "schedule_views": _schema(
        ("view_id", _L),
        ("schedule_viewed_event_date_utc", _TS),
        ("subscriber_id", _L),
        ("subscriber_plan_type_1", _S),
        ("booking_type", _S),
        ("doctor_id", _L),
        ("doctor_type", _S),
        ("booking_state", _S),
        ("hours_from_schedule_viewed_to_next_available", _F),
        ("client_info", _S),
    ),
    # Booking status log: one row per booking version.
    "bookings": _schema(
        ("booking_id", _L),
        ("booking_start_date_utc", _TS),
        ("status", _S),
        ("doctor_id", _L),
        ("doctor_type", _S),
        ("booking_sequence_type", _S),
        ("subscriber_id", _L),
        ("updated_at", _TS),
    ),
    # Weekly network summary per type and specialty.
    "network_weekly": _schema(
        ("reporting_date_week", _D),
        ("doctor_type", _S),
        ("specialty_final", _S),
        ("active_doctors", _L),
        ("dental_total_hours_offered", _F),
        ("surgery_total_hours_offered", _F),
    ),
    # Weekly subscriber summary per week start, plan and state.
    "subscribers_weekly": _schema(
        ("reporting_date_week", _D),
        ("subscriber_last_plan_type", _S),
        ("member_state", _S),
        ("active_subscribers", _L),
        ("active_and_employer_disengaged_subscribers", _L),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset each)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema.

    ``columns`` narrows the projection; the scan's ReadSchema then carries only
    those columns.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df

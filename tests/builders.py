"""Small hand-made tables for worked examples and edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelscope.sources.tables import SCHEMAS

D = dt.date.fromisoformat


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame of table ``name`` with its schema; missing fields are NULL."""
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])


def weekly_row(week, user, doc_id, dtype, city, booked_p, booked, initial_p, initial, offered_p,
               table_max="2021-01-31", name=None, filler=999) -> dict:
    """A provider_weekly row with measures in the family its type selects.

    The other family and both market-offered columns hold ``filler``, which
    must never reach a report.
    """
    fam, other = ("medication", "therapy") if dtype == "Pediatricians" else ("therapy", "medication")
    row = {
        "reporting_week_ending": D(week) if week else None,
        "reporting_week_ending_table_max": D(table_max) if table_max else None,
        "doctor_user_id": user,
        "doctor_id": doc_id,
        "doctor_type": dtype,
        "full_name": user if name is None else name,
        "reporting_city": city,
        f"net_booked_appointments_{fam}_p": booked_p,
        f"net_booked_appointments_{fam}": booked,
        f"net_initial_booked_appointments_{fam}_p": initial_p,
        f"net_initial_booked_appointments_{fam}": initial,
        f"net_total_appointments_{fam}_p": offered_p,
        f"net_total_appointments_{fam}": filler,
    }
    for stem in ("net_booked_appointments", "net_initial_booked_appointments", "net_total_appointments"):
        row[f"{stem}_{other}_p"] = filler
        row[f"{stem}_{other}"] = filler
    return row

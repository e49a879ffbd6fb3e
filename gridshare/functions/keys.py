"""Text identifiers built from a record's key parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_date_text(ts: Column) -> Column:
    """Reporting day as zero-padded ``dd_MM_yyyy`` (NULL stays NULL)."""
    return F.date_format(ts, "dd_MM_yyyy")


def surrogate_key(period: Column, respondent: Column, fueltype: Column,
                  zone_description: Column) -> Column:
    """``day_operator_fuel_zone`` with spaces removed from the zone.

    A NULL part contributes the empty string and keeps its separators, so the
    result is never NULL and always has three underscores between parts.
    """
    parts = [
        key_date_text(period),
        respondent,
        fueltype,
        F.replace(zone_description, F.lit(" "), F.lit("")),
    ]
    return F.concat_ws("_", *[F.coalesce(p, F.lit("")) for p in parts])

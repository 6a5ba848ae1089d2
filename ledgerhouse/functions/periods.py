"""Calendar periods for rollups."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grain names accepted by the rollups and the ``trunc`` unit each maps to. DAY is the date
# itself; WEEK starts on Monday.
GRAINS = {"DAY": None, "WEEK": "week", "MONTH": "month", "QUARTER": "quarter", "YEAR": "year"}


def validate_grains(grains: Iterable[str]) -> tuple[str, ...]:
    """Upper-cased grain names, checked to be known and distinct."""
    out = tuple(g.upper() for g in grains)
    unknown = [g for g in out if g not in GRAINS]
    if unknown:
        raise ValueError(f"unknown grain(s) {unknown}; expected some of {sorted(GRAINS)}")
    if len(set(out)) != len(out):
        raise ValueError(f"grains repeat: {out}")
    return out


def period_start(ts, grain: str) -> Column:
    """First day (a date) of the ``grain`` period holding timestamp or date ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    day = F.to_date(ts)
    unit = GRAINS[grain.upper()]
    return day if unit is None else F.trunc(day, unit)

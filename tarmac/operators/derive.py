"""Derived schedule features of a clean flight table (one projection)."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tarmac import presets
from tarmac.functions.columns import (
    composite_key,
    flag_above,
    flag_in,
    hhmm_hour,
    label_ranges,
    label_sets,
)


@dataclass(frozen=True)
class DeriveSpec:
    day_periods: list = field(default_factory=lambda: list(presets.DAY_PERIODS))
    day_period_default: str = presets.DAY_PERIOD_DEFAULT
    seasons: list = field(default_factory=lambda: list(presets.SEASONS))
    season_default: str = presets.SEASON_DEFAULT
    weekend_days: tuple = tuple(presets.WEEKEND_DAYS)
    long_haul_miles: float = presets.LONG_HAUL_MILES


DEFAULT_SPEC = DeriveSpec()


def derive(df: DataFrame, spec: DeriveSpec = DEFAULT_SPEC) -> DataFrame:
    """Add DepHour, DayPeriod, IsWeekend, Route, Season, ArrHour and IsLongHaul.

    ``withColumns`` keeps this a single projection, so Catalyst fuses it
    with the cleaning filters into one codegen stage.
    """
    dep_hour = hhmm_hour("CRSDepTime")
    out = df.withColumns({"DepHour": dep_hour})
    return out.withColumns({
        "DayPeriod": label_ranges("DepHour", spec.day_periods, spec.day_period_default),
        "IsWeekend": flag_in("DayOfWeek", spec.weekend_days),
        "Route": composite_key(["Origin", "Dest"], "-"),
        "Season": label_sets("Month", spec.seasons, spec.season_default),
        "ArrHour": hhmm_hour("CRSArrTime"),
        "IsLongHaul": flag_above("Distance", spec.long_haul_miles),
    })


def day_period_of(hhmm_col) -> object:
    """DayPeriod of an HHMM scheduled time column (same rule as :func:`derive`)."""
    return label_ranges(hhmm_hour(hhmm_col), presets.DAY_PERIODS, presets.DAY_PERIOD_DEFAULT)

"""Column expressions: each function returns a ``Column`` built from Spark
built-ins, so it stays inside whole-stage code generation."""

from tarmac.functions.columns import (
    as_double,
    as_int,
    composite_key,
    flag_above,
    flag_in,
    hhmm_hour,
    is_missing,
    label_ranges,
    label_sets,
    pct,
    positive_probability,
    round_half_up,
)

__all__ = [
    "as_double", "as_int", "composite_key", "flag_above", "flag_in", "hhmm_hour",
    "is_missing", "label_ranges", "label_sets", "pct", "positive_probability",
    "round_half_up",
]

"""Scalar column functions of the delay model.

All are compositions of ``pyspark.sql.functions`` and are safe under ANSI
mode: text is converted with ``try_cast`` and ratios with ``try_divide`` so a
bad value becomes null instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, NumericType, StringType


# Text that counts as a number; a cast alone would also take "85.00d" and "0x1p3".
DECIMAL_TEXT = r"^(?i:[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(c: str | Column, source_type: DataType | None = None) -> Column:
    """Value as a double; text is trimmed and must be a decimal number, else null."""
    c = _col(c)
    if isinstance(source_type, StringType):
        return F.when(F.trim(c).rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))
    if isinstance(source_type, DoubleType):
        return c
    return c.try_cast("double")


def as_int(c: str | Column, source_type: DataType | None = None) -> Column:
    """Value as an integer. Text goes through its number first, so '1.00' gives 1."""
    c = _col(c)
    if isinstance(source_type, IntegerType):
        return c
    if isinstance(source_type, StringType):
        c = as_double(c, source_type)
    elif source_type is not None and not isinstance(source_type, NumericType):
        c = c.try_cast("double")
    # NaN and infinities have no integer value.
    return F.when(F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")),
                  F.lit(None)).otherwise(c).try_cast("int")


def is_missing(c: str | Column, data_type: DataType | None = None) -> Column:
    """Null, or NaN for floating-point columns."""
    c = _col(c)
    if isinstance(data_type, DoubleType) or data_type is None:
        return c.isNull() | F.isnan(c)
    return c.isNull()


def hhmm_hour(c: str | Column) -> Column:
    """Hour of an HHMM clock integer, truncating: 1759 -> 17, 5 -> 0, 2400 -> 24."""
    return (_col(c) / 100).cast("int")


def label_ranges(c: str | Column, ranges: Sequence[tuple[str, int, int]], default: str) -> Column:
    """First label whose inclusive [low, high] range holds the value, else ``default``."""
    c = _col(c)
    expr = None
    for label, low, high in ranges:
        cond = c.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def label_sets(c: str | Column, sets: Sequence[tuple[str, Iterable[int]]], default: str) -> Column:
    """First label whose value set holds the value, else ``default``."""
    c = _col(c)
    expr = None
    for label, values in sets:
        cond = c.isin(list(values))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def flag_in(c: str | Column, values: Iterable[int]) -> Column:
    """1 when the value is one of ``values``, else 0 (null gives 0)."""
    return F.when(_col(c).isin(list(values)), 1).otherwise(0)


def flag_above(c: str | Column, threshold: float) -> Column:
    """1 when the value is strictly above ``threshold``, else 0 (null gives 0)."""
    return F.when(_col(c) > threshold, 1).otherwise(0)


def composite_key(cols: Sequence[str | Column], sep: str = "-") -> Column:
    """Directional key such as ``JFK-LAX``; null parts are skipped."""
    return F.concat_ws(sep, *[_col(c) for c in cols])


def pct(part: str | Column, total: str | Column) -> Column:
    """100 * part / total as a double, 0 when the total is 0."""
    return F.coalesce(F.try_divide(_col(part).cast("double") * 100.0, _col(total).cast("double")),
                      F.lit(0.0))


def round_half_up(c: str | Column, places: int) -> Column:
    """Round half away from zero (Spark's ``round``), as a double."""
    return F.round(_col(c).cast("double"), places)


def positive_probability(c: str | Column) -> Column:
    """P(class 1) from an MLlib probability vector column."""
    return vector_element(c, 1)


def vector_element(c: str | Column, index: int) -> Column:
    """Element ``index`` of an MLlib vector column."""
    return vector_to_array(_col(c)).getItem(index)

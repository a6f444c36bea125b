"""Cleaning: from raw flight records to the clean modelling table.

The rules run in a fixed order (completion flags, target present, projection,
casts, complete cases, bounds). Each rule is also available as a predicate so
that :func:`cleaning_funnel` can count all of them in a single aggregate over
one scan instead of one count per rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from tarmac import presets
from tarmac.functions.columns import as_double, as_int, is_missing


@dataclass(frozen=True)
class CleanSpec:
    """Column names and thresholds of the cleaning rules."""

    target: str = presets.TARGET
    key: str | None = presets.ROW_KEY
    features: Sequence[str] = tuple(presets.FEATURE_COLUMNS)
    int_columns: Sequence[str] = tuple(presets.INT_COLUMNS)
    double_columns: Sequence[str] = tuple(presets.DOUBLE_COLUMNS)
    flags: Sequence[str] = tuple(presets.COMPLETION_FLAGS)
    bounds: Mapping[str, tuple[float, float]] = field(default_factory=lambda: dict(presets.BOUNDS))
    aliases: Mapping[str, Sequence[str]] = field(default_factory=lambda: dict(presets.COLUMN_ALIASES))


DEFAULT_SPEC = CleanSpec()


def resolve_aliases(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rename an old column name to its canonical one when the canonical is absent."""
    renames = {}
    for canonical, alternates in aliases.items():
        if canonical in df.columns:
            continue
        for alt in alternates:
            if alt in df.columns:
                renames[alt] = canonical
                break
    return df.withColumnsRenamed(renames) if renames else df


def _types(df: DataFrame) -> dict:
    """Column name -> data type, fetched from the plan once."""
    return {f.name: f.dataType for f in df.schema.fields}


def _dtype(df: DataFrame, name: str, types: dict | None = None):
    return (types or _types(df))[name]


def flag_is_zero(df: DataFrame, name: str, types: dict | None = None) -> Column:
    """The flag equals 0; a null or unreadable flag does not."""
    value = as_double(F.col(name), _dtype(df, name, types))
    return F.coalesce(value == 0, F.lit(False))


def selected_columns(df: DataFrame, spec: CleanSpec = DEFAULT_SPEC, types: dict | None = None) -> list[str]:
    """Key, then the present feature columns in list order, then the target."""
    present = types if types is not None else _types(df)
    if spec.target not in present:
        raise ValueError(f"target column {spec.target!r} is missing")
    cols = [c for c in spec.features if c in present]
    lead = [spec.key] if spec.key and spec.key in present else []
    return lead + cols + [spec.target]


def typed_projection(df: DataFrame, spec: CleanSpec = DEFAULT_SPEC,
                     types: dict | None = None) -> list[Column]:
    """Projected columns with their clean types; casts only where the type differs."""
    types = types if types is not None else _types(df)
    out = []
    for name in selected_columns(df, spec, types):
        dt = types[name]
        if name in spec.int_columns or name == spec.target:
            expr = as_int(F.col(name), dt) if not isinstance(dt, IntegerType) else F.col(name)
        elif name in spec.double_columns:
            expr = as_double(F.col(name), dt) if not isinstance(dt, DoubleType) else F.col(name)
        else:
            expr = F.col(name)
        out.append(expr.alias(name))
    return out


def rule_predicates(df: DataFrame, spec: CleanSpec = DEFAULT_SPEC) -> list[tuple[str, Column]]:
    """The cleaning rules in order, as (name, keep-predicate over the raw columns).

    Predicates refer to raw columns (after aliasing), so they can all be
    evaluated side by side in one aggregate.
    """
    types = _types(df)
    rules: list[tuple[str, Column]] = []
    names = {"Cancelled": "cancelled", "Diverted": "diverted"}
    for flag in spec.flags:
        if flag in types:
            rules.append((names.get(flag, flag.lower()), flag_is_zero(df, flag, types)))
        else:
            rules.append((names.get(flag, flag.lower()), F.lit(True)))
    rules.append(("null_target", F.col(spec.target).isNotNull()))

    complete = F.lit(True)
    typed_cols = dict(zip(selected_columns(df, spec, types), typed_projection(df, spec, types)))
    for name, expr in typed_cols.items():
        if name in spec.int_columns or name == spec.target:
            clean_type = IntegerType()
        elif name in spec.double_columns:
            clean_type = DoubleType()
        else:
            clean_type = types[name]
        complete = complete & ~is_missing(expr, clean_type)
    rules.append(("incomplete", complete))

    for name, (low, high) in spec.bounds.items():
        rule = "distance" if name == "Distance" else "duration" if name == "CRSElapsedTime" else name
        if name in types:
            v = typed_cols.get(name, as_double(F.col(name), types[name]))
            rules.append((rule, F.coalesce((v > low) & (v < high), F.lit(False))))
        else:
            rules.append((rule, F.lit(True)))
    return rules


def clean(df: DataFrame, spec: CleanSpec = DEFAULT_SPEC, carry: Sequence[str] = ()) -> DataFrame:
    """Raw flight rows -> clean modelling rows.

    Keeps completed flights with a known target, projects the key, the
    pre-departure columns and the target (as an integer), drops rows with a
    null or NaN in any projected column, and keeps values inside the open
    bounds. Strings are kept exactly as delivered. All steps are narrow, so
    the plan is one scan with pushed-down filters and no shuffle. ``carry``
    names extra columns passed through unchanged (not part of the rules).
    """
    df = resolve_aliases(df, spec.aliases)
    types = _types(df)
    keep = F.col(spec.target).isNotNull()
    for flag in spec.flags:
        if flag in types:
            keep = flag_is_zero(df, flag, types) & keep
    names = selected_columns(df, spec, types)
    projected = df.where(keep).select(*typed_projection(df, spec, types),
                                      *[F.col(c) for c in carry if c not in names])
    # Complete cases and bounds in one filter over the typed columns.
    complete = F.lit(True)
    for name in names:
        clean_type = (IntegerType() if name in spec.int_columns or name == spec.target
                      else DoubleType() if name in spec.double_columns else types[name])
        complete = complete & ~is_missing(F.col(name), clean_type)
    for name, (low, high) in spec.bounds.items():
        if name in names:
            complete = complete & (F.col(name) > low) & (F.col(name) < high)
    return projected.where(complete)


def schedules(df: DataFrame, spec: CleanSpec = DEFAULT_SPEC) -> DataFrame:
    """The distinct flights of ``df`` as known before departure: key and feature columns, by the rules of :func:`clean`.

    Flags, delays and the target play no part, so flights that were cancelled later are there too.
    """
    df = resolve_aliases(df, spec.aliases)
    known = [c for c in (spec.key, *spec.features) if c in df.columns]
    return clean(df.select(*known).distinct().withColumn(spec.target, F.lit(0)), spec).drop(spec.target)


def cleaning_funnel(df: DataFrame, spec: CleanSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows left and removed after each rule, charged to the first rule that drops them.

    One aggregate over one scan: each rule's cumulative predicate becomes a
    ``count_if``; the result is unpivoted into (step, rule, remaining, removed).
    """
    df = resolve_aliases(df, spec.aliases)
    rules = rule_predicates(df, spec)
    aggs = [F.count(F.lit(1)).alias("r0")]
    cumulative = F.lit(True)
    for i, (_, pred) in enumerate(rules, start=1):
        cumulative = cumulative & pred
        aggs.append(F.count_if(cumulative).alias(f"r{i}"))
    counts = df.agg(*aggs)
    steps = F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(name).alias("rule"),
                 F.col(f"r{i}").alias("remaining"),
                 (F.col(f"r{i - 1}") - F.col(f"r{i}")).alias("removed"))
        for i, (name, _) in enumerate(rules, start=1)
    ])
    return counts.select(F.inline(steps)).select(
        F.col("step").cast("int"), "rule", F.col("remaining").cast("long"),
        F.col("removed").cast("long"))

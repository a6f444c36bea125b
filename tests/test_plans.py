"""Physical plan shapes: single scans, JVM-only pipelines, pushed filters,
partitioned windows."""

import re

import pytest

from tarmac.operators import evaluate as ev
from tarmac.plans import flights, scoring, versions
from tarmac.sources import archives as arch
from tarmac.sources.tables import read_table


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def _python_nodes(plan: str) -> list[str]:
    nodes = r"(MapInPandas|ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|PythonUDF)"
    return re.findall(rf"^\(\d+\) {nodes}", plan, re.M)


@pytest.mark.parametrize("job", [flights.null_profile, flights.cleaning_funnel, flights.null_profile_by_file,
                                 flights.delay_share_by_route])
def test_profile_and_funnel_scan_once(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert not _python_nodes(plan)


def test_clean_pushes_filters_and_prunes_columns(spark, sf001):
    plan = _plan(flights.delay_share_by_day_period(spark, sf001))
    assert "PushedFilters: [IsNotNull(ArrDel15)" in plan
    assert "GreaterThan(Distance,0.0)" in plan and "LessThan(CRSElapsedTime,1000.0)" in plan
    scan = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "Tail_Number" not in scan and "OriginCityName" not in scan and "landed_at" not in scan


@pytest.mark.parametrize("job", [scoring.roc_auc_exact, scoring.roc_curve, scoring.model_metrics,
                                 scoring.auc_by_carrier, versions.flight_redeliveries,
                                 ])
def test_no_python_in_jvm_jobs(spark, sf001, job):
    assert not _python_nodes(_plan(job(spark, sf001)))


def test_only_archive_reading_runs_python(spark, sf001):
    plan = _plan(arch.archive_contents(read_table(spark, sf001, "archives")))
    assert _python_nodes(plan) == ["MapInPandas"]


def test_score_windows_are_partitioned(spark, sf001):
    scored = scoring.scored_rows(spark, sf001)
    for df in (ev.running_counts(ev.score_counts(scored, ["model"]), ["model"]),
               ev.roc_curve(scored, ["model"])):
        plan = _plan(df)
        specs = re.findall(r"Arguments: \[[^\n]*?windowspecdefinition\(([^,)]*)", plan)
        assert specs and all(spec.startswith("model") for spec in specs)

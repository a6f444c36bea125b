"""The run report from whatever summaries are there."""

from tarmac import presets
from tarmac.plans import flights, report
from tarmac.sources.zones import zones_for


def test_report_without_any_summary(spark):
    rows = report.run_overview(spark, zones_for(spark, "test_report")).collect()
    assert all(r.value is None for r in rows)
    assert {(r.section, r.item) for r in rows if r.model == ""} == {
        ("dataset", "raw_rows"), ("dataset", "raw_cols"), ("dataset", "clean_rows"), ("classes", "delayed_pct"),
        ("classes", "on_time_pct"), ("training", "train_rows"), ("training", "test_rows")}
    assert {r.model for r in rows if r.section == "models"} == set(presets.MODEL_ORDER)
    assert all(r.is_best is False for r in rows if r.section == "models")


def test_report_on_a_run_that_only_cleaned(spark, sf0001):
    run = zones_for(spark, "test_report")
    clean = flights.clean_job(spark, flights.raw_flights(spark, sf0001), run)
    values = {r.item: r.value for r in report.report_on_run(spark, run.root).collect() if r.model == ""}
    assert values["clean_rows"] == clean.count() and values["raw_rows"] is None
    assert values["delayed_pct"] == 100 * clean.where("ArrDel15 = 1").count() / clean.count()
    assert abs(values["delayed_pct"] + values["on_time_pct"] - 100) < 1e-9

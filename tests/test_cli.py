"""The command-line runner lists the jobs and runs one of them."""

from tarmac.__main__ import jobs, main


def test_list_covers_plan_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "flights.delay_share_by_route" in out and "scoring.roc_curve" in out
    assert "modelling.end_to_end_delay_model" in jobs()


def test_run_writes_parquet(spark, sf0001, tmp_path):
    out = tmp_path / "shares"
    assert main(["run", "flights.delay_share_by_season", sf0001, "--out", str(out)]) == 0
    rows = spark.read.parquet(str(out)).collect()
    assert rows and {r.Season for r in rows} <= {"Winter", "Spring", "Summer", "Fall"}

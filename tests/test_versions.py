"""Copies, flight versions and order-independent, replay-safe merges."""

import datetime as dt

from tarmac.operators import versions as v
from tarmac.plans.versions import CURRENT_COLUMNS, read_current, upsert_job
from tarmac.sources.tables import read_table

SCHEMA = ("FlightDate date, Reporting_Airline string, Flight_Number_Reporting_Airline int, Origin string, "
          "Dest string, CRSDepTime int, record_id long, source_file string, landed_at timestamp, "
          "ArrDelay double, ArrDel15 double, Cancelled double, Diverted double")
D = dt.date(2015, 1, 5)
T1, T2 = dt.datetime(2015, 2, 1), dt.datetime(2015, 3, 1)


def _rows():
    return [
        (D, "AA", 1, "JFK", "LAX", 900, 1, "f1", T1, 5.0, 0.0, 0.0, 0.0),
        (D, "AA", 1, "JFK", "LAX", 900, 1, "f1", T1, 5.0, 0.0, 0.0, 0.0),   # exact copy
        (D, "AA", 1, "JFK", "LAX", 900, 7, "c1", T2, 25.0, 1.0, 0.0, 0.0),  # later correction
        (D, "aa", 1, "JFK", "LAX", 900, 2, "f1", T1, None, None, 0.0, 0.0),  # other carrier code
        (D, "BB", 2, "JFK", "LAX", 900, 3, "f1", T2, 1.0, 0.0, 0.0, 0.0),
        (D, "BB", 2, "JFK", "LAX", 900, 4, "f1", T2, 2.0, None, 0.0, 0.0),  # tie on time: larger id
    ]


def test_latest_versions(spark):
    out = {(r.Reporting_Airline, r.record_id, r.versions) for r in v.latest_versions(spark.createDataFrame(
        _rows(), SCHEMA)).collect()}
    assert out == {("AA", 7, 2), ("aa", 2, 1), ("BB", 4, 2)}


def test_redeliveries(spark):
    out = {r.Reporting_Airline: (r.versions, r.target_changed)
           for r in v.redeliveries(spark.createDataFrame(_rows(), SCHEMA)).collect()}
    assert out == {"AA": (2, True), "BB": (2, True)}


def test_merge_is_order_independent_and_replay_safe(spark):
    rows = _rows()
    want = sorted(tuple(r) for r in v.latest_versions(spark.createDataFrame(rows, SCHEMA)).collect())
    empty_cur = spark.createDataFrame([], SCHEMA + ", versions long")
    empty_seen = spark.createDataFrame([], "FlightDate date, Reporting_Airline string, "
                                           "Flight_Number_Reporting_Airline int, Origin string, Dest string, "
                                           "CRSDepTime int, record_id long")
    for order in [tuple(range(len(rows))), tuple(reversed(range(len(rows))))]:
        cur, seen = empty_cur, empty_seen
        for i in order:
            batch = spark.createDataFrame([rows[i]], SCHEMA)
            cur, seen = v.merge_latest(cur, seen, batch)
            cur, seen = v.merge_latest(cur, seen, batch)  # a replayed batch changes nothing
            cur, seen = spark.createDataFrame(cur.collect(), cur.schema), spark.createDataFrame(
                seen.collect(), seen.schema)
        assert sorted(tuple(r) for r in cur.collect()) == want


def _files(folder):
    return {str(p) for p in folder.rglob("*.parquet")}


def test_stored_table_after_deliveries_in_any_order(spark, sf0001, tmp_path):
    legs = read_table(spark, sf0001, "flight_legs").where("DayofMonth <= 2")
    want = sorted(map(str, v.latest_versions(legs).select(*CURRENT_COLUMNS).collect()))
    first = legs.where("pmod(hash(source_file, record_id), 3) = 0")
    second = legs.where("pmod(hash(source_file, record_id), 3) > 0")
    for name, order in (("ab", [first, second]), ("ba", [second, first]), ("again", [first, second, second, first])):
        for part in order:
            upsert_job(spark, part, f"file://{tmp_path}/{name}")
        assert sorted(map(str, read_current(spark, f"file://{tmp_path}/{name}").collect())) == want


def test_merge_writes_only_the_dates_it_touches(spark, tmp_path):
    other = [(dt.date(2015, 1, 9), *r[1:]) for r in _rows()]
    upsert_job(spark, spark.createDataFrame(_rows() + other, SCHEMA), f"file://{tmp_path}/t")
    before = _files(tmp_path)
    later = (D, "AA", 1, "JFK", "LAX", 900, 9, "c2", dt.datetime(2015, 4, 1), 3.0, 0.0, 0.0, 0.0)
    table = upsert_job(spark, spark.createDataFrame([later], SCHEMA), f"file://{tmp_path}/t")
    added = _files(tmp_path) - before
    assert added and all("FlightDate=2015-01-05" in p for p in added) and before < _files(tmp_path)
    rows = {(r.FlightDate.day, r.Reporting_Airline): (r.record_id, r.versions) for r in table.collect()}
    assert rows == {(5, "AA"): (9, 3), (5, "aa"): (2, 1), (5, "BB"): (4, 2), (9, "AA"): (7, 2), (9, "aa"): (2, 1), (9, "BB"): (4, 2)}


def test_replayed_batch_and_unfinished_merge(spark, tmp_path):
    table = f"file://{tmp_path}/t"
    rows = _rows()
    upsert_job(spark, spark.createDataFrame(rows[:2], SCHEMA), table, version=0)
    for _ in range(2):
        upsert_job(spark, spark.createDataFrame(rows[2:], SCHEMA), table, version=1)
    want = sorted(map(tuple, v.latest_versions(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert sorted(map(tuple, read_current(spark, table).collect())) == want
    # A merge that was stopped has no success marker and does not count.
    (tmp_path / "t/current/merge=2/FlightDate=2015-01-05").mkdir(parents=True)
    assert sorted(map(tuple, read_current(spark, table).collect())) == want


def test_larger_tables_are_grouped_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(v, "TASK_ROWS", 100)
    rows = spark.range(4000, numPartitions=1).selectExpr("id % 2000 AS record_id", "id % 2000 AS value")
    sizes = v.dedup_records(rows).rdd.glom().map(len).collect()
    assert len(sizes) == 40 and sum(sizes) == 2000 and max(sizes) <= 100


def test_redeliveries_of_many_small_tasks(spark, monkeypatch):
    rows = spark.createDataFrame(_rows(), SCHEMA)
    want = sorted(map(str, v.redeliveries(rows).collect()))
    monkeypatch.setattr(v, "TASK_ROWS", 1)
    found = v.redeliveries(rows)
    assert f", {len(_rows())})" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, found.collect())) == want


def test_merge_stores_only_new_load_ids_and_keeps_null_keys(spark, tmp_path):
    table = f"file://{tmp_path}/t"
    rows = [*_rows(), (D, None, 3, "JFK", "LAX", None, 5, "f1", T1, 1.0, 0.0, 0.0, 0.0)]
    for part in (rows[:3], rows[2:], rows):
        upsert_job(spark, spark.createDataFrame(part, SCHEMA), table)
    want = sorted(map(str, v.latest_versions(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert sorted(map(str, read_current(spark, table).collect())) == want
    assert spark.read.schema("record_id long").parquet(f"{table}/seen").count() == len({r[6] for r in rows})

import datetime as dt
import uuid

import pytest
from pyspark.sql import Row

from hourlake.operators.merge import difference_by_key, merge_by_key
from hourlake.plans import summary, table_jobs
from hourlake.schemas import EVENTS
from hourlake.session import shared_root
from hourlake.sources import events_table
from tests.oracle import assert_same

T0 = dt.datetime(2026, 1, 5)
T1 = dt.datetime(2026, 2, 1)


def ev(i, repo, date, stamp):
    return Row(id=i, type="PushEvent", repo_name=repo, actor_login="ann",
               created_at=dt.datetime.combine(date, dt.time(12)) if date else None,
               date=date, hour=12 if date else None, extracted_at=stamp)


D = dt.date


@pytest.fixture()
def table(spark):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS hl_test LOCATION '{shared_root(spark)}/test-warehouse'")
    name = f"hl_test.events_{uuid.uuid4().hex[:8]}"
    events_table.ensure_events_table(spark, name)
    target = [ev("a", "r/1", D(2026, 1, 1), T0), ev("b", "r/2", D(2026, 1, 2), T0),
              ev("c", "r/3", D(2026, 1, 3), T0), ev("e", "r/5", D(2026, 1, 2), T0)]
    events_table.append_events(spark.createDataFrame(target, EVENTS), name)
    return name


def batch(spark):
    rows = [ev("a", "r/1", D(2026, 1, 2), T1), ev("d", "r/4", D(2026, 1, 4), T1),
            ev("e", None, D(2026, 1, 2), T1)]
    return spark.createDataFrame(rows, EVENTS)


def table_state(spark, name):
    return sorted((r.id, r.repo_name, r.date, r.extracted_at)
                  for r in events_table.read_events_table(spark, name).collect())


EXPECTED = [
    ("a", "r/1", D(2026, 1, 2), T1), ("b", "r/2", D(2026, 1, 2), T0), ("c", "r/3", D(2026, 1, 3), T0),
    ("d", "r/4", D(2026, 1, 4), T1), ("e", None, D(2026, 1, 2), T1),
]


def test_upsert_moves_keys_and_drops_empty_partitions(spark, table):
    stats = events_table.upsert_events(spark, batch(spark), table)
    assert table_state(spark, table) == EXPECTED
    parts = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    assert "date=2026-01-01" not in parts
    assert stats["dropped_partitions"] == 1
    events_table.upsert_events(spark, batch(spark), table)
    assert table_state(spark, table) == EXPECTED


def test_upsert_rejects_null_id_before_writing(spark, table):
    before = table_state(spark, table)
    bad = spark.createDataFrame([ev(None, "r/9", D(2026, 1, 9), T1)], EVENTS)
    with pytest.raises(Exception):
        events_table.upsert_events(spark, bad, table)
    assert table_state(spark, table) == before


def test_upsert_keeps_last_read_copy(spark, table):
    rows = [
        Row(**ev("x", "first", D(2026, 1, 7), T1).asDict(), file_date=D(2026, 1, 7), file_hour=10, line_no=0),
        Row(**ev("x", "second", D(2026, 1, 6), T1).asDict(), file_date=D(2026, 1, 7), file_hour=2, line_no=5),
    ]
    df = spark.createDataFrame(rows)
    events_table.upsert_events(spark, df, table, order_by=["file_date", "file_hour", "line_no"])
    got = [r for r in table_state(spark, table) if r[0] == "x"]
    assert got == [("x", "first", D(2026, 1, 7), T1)]


def test_merge_by_key_keeps_duplicate_untouched_rows(spark):
    target = spark.createDataFrame([ev("a", "r/1", D(2026, 1, 1), T0)] * 2 + [ev("b", "r/2", D(2026, 1, 1), T0)] * 2,
                                   EVENTS)
    source = spark.createDataFrame([ev("b", "r/9", D(2026, 1, 3), T1)], EVENTS)
    out = sorted((r.id, r.repo_name) for r in merge_by_key(target, source).collect())
    assert out == [("a", "r/1"), ("a", "r/1"), ("b", "r/9")]
    again = sorted((r.id, r.repo_name) for r in merge_by_key(merge_by_key(target, source), source).collect())
    assert again == out


def test_key_moves_report(spark, tables):
    assert_same(table_jobs.key_moves_report(spark, tables), table_jobs.KEY_MOVES_REPORT_SQL, tables)


def test_export_overwrites(spark, tables, tmp_path):
    folder = str(tmp_path / "export")
    first = table_jobs.export_events_by_date(spark, tables, folder).count()
    second = table_jobs.export_events_by_date(spark, tables, folder).count()
    ids = table_jobs.export_events_by_date(spark, tables, folder).select("id").distinct().count()
    assert first == second == ids


def test_merge_batch_matches_sql(spark, tables):
    assert_same(table_jobs.merge_batch(spark, tables), table_jobs.MERGE_BY_KEY_SQL, tables)


def test_export_matches_sql(spark, tables):
    assert_same(table_jobs.export_events_by_date(spark, tables), table_jobs.EXPORT_EVENTS_BY_DATE_SQL, tables)


def test_upsert_can_empty_the_null_date_partition(spark):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS hl_test LOCATION '{shared_root(spark)}/test-warehouse'")
    name = f"hl_test.events_{uuid.uuid4().hex[:8]}"
    events_table.ensure_events_table(spark, name)
    events_table.append_events(spark.createDataFrame(
        [ev("n", "r/1", None, T0), ev("m", "r/2", D(2026, 1, 1), T0)], EVENTS), name)
    events_table.upsert_events(spark, spark.createDataFrame([ev("n", "r/1", D(2026, 1, 3), T1)], EVENTS), name)
    assert table_state(spark, name) == [("m", "r/2", D(2026, 1, 1), T0), ("n", "r/1", D(2026, 1, 3), T1)]
    parts = {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    assert parts == {"date=2026-01-01", "date=2026-01-03"}


def files_per_date(spark, name):
    rows = spark.table(name).select("date", "_metadata.file_path").distinct().groupBy("date").count().collect()
    return {r.date: r["count"] for r in rows}


def test_upsert_leaves_files_of_other_dates(spark, table):
    files = lambda: {r[0] for r in spark.table(table).select("_metadata.file_path").distinct().collect()}
    before = files()
    events_table.upsert_events(spark, batch(spark), table)
    kept = before & files()
    assert kept and all("date=2026-01-03" in f for f in kept)


def test_repair(spark, table):
    # Repeated ids, a row under a wrong date and hour, and a file for each row.
    wrong = Row(**{**ev("f", "R/6", D(2026, 1, 6), T0).asDict(), "date": D(2026, 1, 9), "hour": 3})
    timeless = Row(**{**ev("g", None, None, T0).asDict(), "date": D(2026, 1, 10), "hour": 3})
    extra = [ev("a", "r/1-new", D(2026, 1, 2), T1), ev("b", "r/2", D(2026, 1, 2), T0), wrong, timeless]
    for row in extra:
        events_table.append_events(spark.createDataFrame([row], EVENTS), table)
    done = events_table.repair_events_table(spark, table)
    assert done["dropped_partitions"] == 3
    expected = [
        ("a", "r/1-new", D(2026, 1, 2), T1), ("b", "r/2", D(2026, 1, 2), T0), ("c", "r/3", D(2026, 1, 3), T0),
        ("e", "r/5", D(2026, 1, 2), T0), ("f", "R/6", D(2026, 1, 6), T0), ("g", None, None, T0),
    ]
    assert table_state(spark, table) == expected
    assert {r.id: r.hour for r in spark.table(table).collect()}["f"] == 12
    assert files_per_date(spark, table) == {D(2026, 1, 2): 1, D(2026, 1, 3): 1, D(2026, 1, 6): 1, None: 1}
    again = events_table.repair_events_table(spark, table)
    assert again == {"batch_rows": 0, "affected_partitions": 0, "dropped_partitions": 0, "dates": []}
    assert table_state(spark, table) == expected


def test_repair_merges_small_files_only(spark, table):
    for i in range(5):
        events_table.append_events(spark.createDataFrame([ev(f"s{i}", "r/1", D(2026, 1, 3), T0)], EVENTS), table)
    rows = table_state(spark, table)
    done = events_table.repair_events_table(spark, table)
    assert D(2026, 1, 3) in done["dates"] and done["batch_rows"] == 0
    assert files_per_date(spark, table)[D(2026, 1, 3)] == 1
    assert table_state(spark, table) == rows


def test_summary_follows_upserts(spark, table):
    name = table + "_summary"
    counted = lambda: sorted(map(tuple, summary.daily_counts(spark.table(table)).collect()), key=str)
    stored = lambda: sorted(map(tuple, summary.read_summary(spark, name).collect()), key=str)
    events_table.append_events(spark.createDataFrame([ev("z", None, None, T0), ev("e", "r/5", D(2026, 1, 2), T0)], EVENTS), table)
    summary.refresh_summary(spark, table, name)
    assert stored() == counted() and len(stored()) == 5
    files = lambda: {r[0] for r in spark.table(name).select("_metadata.file_path").distinct().collect()}
    before = files()
    # Key a leaves January 1 empty; z leaves the null date; January 3 is untouched.
    moved = [ev("a", "r/1", D(2026, 1, 2), T1), ev("z", "r/9", D(2026, 1, 4), T1)]
    done = events_table.upsert_events(spark, spark.createDataFrame(moved, EVENTS), table)
    summary.refresh_summary(spark, table, name, done["dates"])
    assert stored() == counted() and {r[0] for r in stored()} == {D(2026, 1, 2), D(2026, 1, 3), D(2026, 1, 4)}
    assert [f for f in before & files() if "date=2026-01-03" in f]
    summary.refresh_summary(spark, table, name, [])
    summary.refresh_summary(spark, table, name, done["dates"])
    assert stored() == counted()


def test_reconcile_matches_sql(spark, tables):
    assert_same(table_jobs.reconcile_events_table(spark, tables), table_jobs.RECONCILE_EVENTS_TABLE_SQL, tables)


def test_difference_by_key(spark):
    schema = "id string, name string, n int, other int"
    table = spark.createDataFrame(
        [("same", "a", None, 1), ("moved", "a", None, 1), ("twice", "a", 1, 1), ("twice", "a", 1, 1), ("gone", "a", 1, 1)], schema)
    lake = spark.createDataFrame([("same", "a", None, 2), ("moved", "A", 5, 1), ("twice", "a", 1, 1), ("new", "a", 1, 1)], schema)
    got = difference_by_key(table, lake, "id", ["name", "n"]).collect()
    assert sorted((r.id, r.status, r.table_rows, r.changed_columns) for r in got) == [
        ("gone", "not_in_lake", 1, []), ("moved", "changed", 1, ["name", "n"]), ("new", "missing", 0, []), ("twice", "repeated", 2, []),
    ]

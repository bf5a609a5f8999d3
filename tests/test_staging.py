import datetime as dt

from pyspark.sql import functions as F

from hourlake.plans import staging
from tests.oracle import assert_same

RUN = dt.datetime(2026, 2, 1)


def test_flatten_events(spark, tables):
    assert_same(staging.flatten_events(spark, tables), staging.FLATTEN_EVENTS_SQL, tables)


def test_derive_time_columns(spark, tables):
    assert_same(staging.derive_time_columns(spark, tables), staging.DERIVE_TIME_COLUMNS_SQL, tables)


def test_conform_columns(spark, tables):
    assert_same(staging.conform_columns(spark, tables), staging.CONFORM_COLUMNS_SQL, tables)


def test_dedup_keep_last(spark, tables):
    assert_same(staging.dedup_keep_last(spark, tables), staging.DEDUP_KEEP_LAST_SQL, tables)


def test_union_batches(spark, tables):
    assert_same(staging.union_batches(spark, tables), staging.UNION_BATCHES_SQL, tables)


def test_stage_events(spark, tables):
    for start, end in [("2026-01-01", "2026-01-31"), ("2026-01-10", "2026-01-20")]:
        df = staging.stage_events(spark, tables, start, end, RUN)
        assert_same(df, staging.stage_events_sql(start, end, "2026-02-01 00:00:00"), tables)


def test_stage_files(spark, tables):
    df = staging.stage_files(spark, tables, run_ts=RUN)
    assert_same(df, staging.stage_files_sql("2026-01-10", "2026-01-20", "2026-02-01 00:00:00"), tables)


def test_stage_files_empty_range_keeps_schema(spark, tables):
    df = staging.stage_files(spark, tables, "2030-01-01", "2030-01-02", RUN)
    assert df.columns == ["id", "type", "repo_name", "actor_login", "created_at", "date", "hour", "extracted_at"]
    assert df.count() == 0


def test_stamp_is_one_value_and_stable(spark, tables):
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    df = staging.stamp_extracted_at(spark, tables)
    first = df.select(F.min("extracted_at"), F.max("extracted_at")).first()
    again = df.select(F.min("extracted_at")).first()[0]
    after = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert first[0] == first[1] == again
    assert before - dt.timedelta(seconds=1) <= first[0] <= after
    fixed = staging.stamp_extracted_at(spark, tables, RUN).select("extracted_at").distinct().collect()
    assert [r[0] for r in fixed] == [RUN]


def test_flatten_nested_events(spark, tables):
    assert_same(staging.flatten_nested_events(spark, tables), staging.FLATTEN_NESTED_EVENTS_SQL, tables)


def test_flatten_nested_keeps_arrays_and_quotes_dots(spark):
    from hourlake.operators.events import flatten_nested

    df = spark.createDataFrame([((1, ("x", [1, 2])), "v")], "a struct<b:int, c:struct<d:string, e:array<int>>>, `f.g` string")
    out = flatten_nested(df)
    assert out.columns == ["a.b", "a.c.d", "a.c.e", "f.g"]
    assert out.first()["a.c.e"] == [1, 2]


def test_union_batches_operator(spark):
    from hourlake.operators.events import union_batches

    one = spark.createDataFrame([("1", "x")], "id string, type string")
    two = spark.createDataFrame([("1", "a/b")], "id string, repo_name string")
    rows = union_batches(one, two).orderBy("batch").collect()
    assert [tuple(r) for r in rows] == [(1, "1", "x", None), (2, "1", None, "a/b")]


def test_dates_and_hours_do_not_depend_on_the_session_zone(spark, tables):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        from hourlake.functions.time import utc_date, utc_hour

        row = spark.sql("SELECT to_timestamp('2026-01-01T23:30:00-08:00') AS t").select(
            utc_date(F.col("t")).alias("d"), utc_hour(F.col("t")).alias("h")).first()
        assert (row.d, row.h) == (dt.date(2026, 1, 2), 7)
        before = spark.sql("SELECT to_timestamp('1969-12-31T23:30:00Z') AS t").select(
            utc_date(F.col("t")).alias("d"), utc_hour(F.col("t")).alias("h")).first()
        assert (before.d, before.h) == (dt.date(1969, 12, 31), 23)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

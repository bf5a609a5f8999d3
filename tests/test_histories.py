import datetime as dt
import random
import statistics

import pytest

from hourlake.operators.medians import exact_medians
from hourlake.plans import histories
from tests.conftest import data_dir
from tests.oracle import assert_same

REPORTS = [
    (histories.repository_name_history, histories.REPOSITORY_NAME_HISTORY_SQL),
    (histories.pull_request_turnaround, histories.PULL_REQUEST_TURNAROUND_SQL),
    (histories.contributor_retention, histories.CONTRIBUTOR_RETENTION_SQL),
    (histories.actor_repo_churn, histories.ACTOR_REPO_CHURN_SQL),
    (histories.repository_bus_factor, histories.REPOSITORY_BUS_FACTOR_SQL),
    (histories.activity_by_actor_clock, histories.ACTIVITY_BY_ACTOR_CLOCK_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("report, sql", REPORTS, ids=lambda x: getattr(x, "__name__", ""))
def test_reports_match_sql(spark, report, sql, tables):
    assert_same(report(spark, data_dir(tables)), sql, data_dir(tables))


def write_events(spark, folder, rows):
    """Raw events made up for a test: (id, type, actor id, repository id and name, payload, time)."""
    raw = [
        (i, kind, (actor, f"login-{actor}"), (repo, name), payload, time, dt.date(2026, 1, 1), 0, at)
        for at, (i, kind, actor, repo, name, payload, time) in enumerate(rows)
    ]
    schema = ("id string, type string, actor struct<id:long,login:string>, repo struct<id:long,name:string>, payload string, "
              "created_at string, file_date date, file_hour int, line_no long")  # fmt: skip
    spark.createDataFrame(raw, schema).write.parquet(f"{folder}/raw_events.parquet")
    return str(folder)


def push(i, actor, repo, name, time):
    return str(i), "PushEvent", actor, repo, name, "{}", time


def test_names_over_hour_borders_and_back(spark, tmp_path):
    names = [("a/x", "05T10:10"), ("a/x", "05T10:50"), ("a/x", "05T11:20"), ("A/x", "05T11:30"), ("a/x", "05T11:30"), ("a/x", "09T00:00")]
    rows = [push(i, 1, 7, name, f"2026-01-{time}:00Z") for i, (name, time) in enumerate(names)]
    got = histories.repository_name_history(spark, write_events(spark, tmp_path / "t", rows)).orderBy("period").collect()
    at = lambda day, hour, minute: dt.datetime(2026, 1, day, hour, minute)
    assert [tuple(r) for r in got] == [
        (7, 1, "a/x", at(5, 10, 10), at(5, 11, 30), 3), (7, 2, "A/x", at(5, 11, 30), at(5, 11, 30), 1),
        (7, 3, "a/x", at(5, 11, 30), None, 2),
    ]


def test_turnaround_ignores_closings_before_the_opening(spark, tmp_path):
    pull = lambda i, action, number, hour: (
        str(i), "PullRequestEvent", 1, 7, "a/x", f'{{"action": "{action}", "number": {number}}}', f"2026-01-05T{hour:02}:30:00Z")
    rows = [pull(0, "closed", 1, 1), pull(1, "opened", 1, 2), pull(2, "closed", 1, 5), pull(3, "closed", 1, 9),
            pull(4, "opened", 2, 2), pull(5, "closed", 2, 3), pull(6, "opened", 3, 2), pull(7, "opened", '"4"', 2)]
    tables = write_events(spark, tmp_path / "t", rows)
    assert [tuple(r) for r in histories.pull_request_turnaround(spark, tables, None).collect()] == [(7, 3, 2, 2.0)]


def test_retention_has_empty_weeks(spark, tmp_path):
    days = {1: [5, 6, 26], 2: [7], 3: [19]}
    rows = [push(f"{a}-{d}", a, 7, "a/x", f"2026-01-{d:02}T23:59:59Z") for a, found in days.items() for d in found]
    got = histories.contributor_retention(spark, write_events(spark, tmp_path / "t", rows)).collect()
    assert sorted(tuple(r) for r in got) == [
        (dt.date(2026, 1, 5), 0, 2, 2, 100.0), (dt.date(2026, 1, 5), 1, 2, 0, 0.0), (dt.date(2026, 1, 5), 2, 2, 0, 0.0),
        (dt.date(2026, 1, 5), 3, 2, 1, 50.0), (dt.date(2026, 1, 19), 0, 1, 1, 100.0), (dt.date(2026, 1, 19), 1, 1, 0, 0.0),
    ]


def test_churn_counts_each_silence(spark, tmp_path):
    rows = [push(i, 1, 7, "a/x", f"2026-01-{d:02}T12:00:00Z") for i, d in enumerate([5, 11, 12, 26])] + [push(9, 2, 8, "b/y", "2026-01-05T12:00:00Z")]
    got = histories.actor_repo_churn(spark, write_events(spark, tmp_path / "t", rows)).select("actor_id", "week_start", "events").collect()
    assert sorted(tuple(r) for r in got) == [(1, dt.date(2026, 1, 12), 1), (2, dt.date(2026, 1, 5), 1)]


def test_medians_of_uneven_groups(spark):
    rng = random.Random(4)
    groups = {k: [rng.choice([rng.randrange(-50, 50), rng.randrange(10**6)]) for _ in range(n)] for k, n in enumerate([1, 2, 3, 10, 501, 1000])}
    groups[9] = [5] * 400 + [6]
    rows = [(k, v) for k, values in groups.items() for v in [*values, None]]
    got = exact_medians(spark.createDataFrame(rows, "k int, v long"), ["k"], "v", 10).collect()
    assert {r.k: r["median"] for r in got} == {k: statistics.median(v) for k, v in groups.items()}


def test_bus_factor_counts_the_fewest_actors(spark, tmp_path):
    # Pushes per actor: repository 1 has 3, 1, 1, 1 (half is exactly one actor's), 2 has 2, 2, 2, 1, 1.
    made = {1: [3, 1, 1, 1], 2: [2, 2, 2, 1, 1], 3: [1]}
    each = [(actor, repo) for repo, counts in made.items() for actor, n in enumerate(counts) for _ in range(n)]
    rows = [push(i, actor, repo, "a/x", "2026-01-05T10:00:00Z") for i, (actor, repo) in enumerate(each)]
    got = histories.repository_bus_factor(spark, write_events(spark, tmp_path / "t", rows)).orderBy("repo_id").collect()
    assert [tuple(r) for r in got] == [(1, 6, 4, 1, 50.0), (2, 8, 5, 2, 25.0), (3, 1, 1, 1, 100.0)]


def test_actor_clock_starts_with_the_quiet_time(spark, tmp_path):
    # Actor 1 works from 20 to 11 UTC on an odd day, so their quiet time starts at 12; actor 2 has no odd day.
    hours = [*range(20, 24), *range(12)]
    rows = [push(h, 1, 7, "a/x", f"2026-01-05T{h:02}:00:00Z") for h in hours]
    rows += [push(100 + h, 1, 7, "a/x", f"2026-01-06T{h:02}:30:00Z") for h in (12, 11, 11)]
    rows = [*{r[0]: r for r in rows}.values(), push(500, 1, 7, "a/x", "2026-01-08T11:59:59Z"), push(501, 2, 7, "a/x", "2026-01-06T05:00:00Z")]
    got = histories.activity_by_actor_clock(spark, write_events(spark, tmp_path / "t", rows)).orderBy("own_hour").collect()
    assert [tuple(r) for r in got] == [(0, 1, 0, 1), (23, 2, 0, 1)]

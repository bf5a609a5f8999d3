import datetime as dt
import gzip
import os
import tempfile

import pytest

# Small lake made up for these tests: a numeric id, a repeated id whose later
# copy has the earlier time, an event with most fields absent, an offset time,
# a null time, a blank line, an empty file and a file filed a day late.
FILES = {
    "year=2026/month=01/day=01/2.json.gz": [
        '{"id":"1","type":"PushEvent","repo":{"name":"a/x","id":9},"actor":{"login":"ann"},'
        '"created_at":"2026-01-01T02:00:00Z","payload":{"commits":[{"sha":"f0"}]}}',
        '{"id":2,"type":"IssuesEvent","repo":{"name":"a/x"},"actor":{"login":"ci[bot]"},'
        '"created_at":"2026-01-01T02:10:00Z"}',
        "",
        '{"id":"3","type":"PushEvent","repo":{"name":"a/old"},"actor":{"login":"abbott"},'
        '"created_at":"2026-01-01T02:20:00Z"}',
    ],
    "year=2026/month=01/day=01/3.json.gz": [],
    "year=2026/month=01/day=01/10.json.gz": [
        '{"id":"3","type":"PullRequestEvent","repo":{"name":"a/x"},"actor":{"login":"abbott"},'
        '"created_at":"2026-01-01T02:15:00Z"}',
        '{"id":"4","created_at":"2026-01-01T10:30:00Z"}',
        '{"id":"5","type":"IssueCommentEvent","repo":{"name":"b/y"},"actor":{"login":"ann"},'
        '"created_at":"2026-01-01T23:30:00-08:00"}',
        '{"id":"6","type":"PushEvent","repo":{"name":"b/y"},"actor":{"login":"ann"},"created_at":null}',
    ],
    "year=2026/month=01/day=02/0.json.gz": [
        '{"id":"7","type":"PullRequestReviewCommentEvent","repo":{"name":"b/y"},"actor":{"login":"BigBot"},'
        '"created_at":"2026-01-01T23:59:59Z"}',
    ],
}


def write_lake(files, root=None):
    root = root or tempfile.mkdtemp(prefix="lake-")
    for rel, lines in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(gzip.compress("".join(x + "\n" for x in lines).encode()))
    return root


@pytest.fixture(scope="module")
def small_lake():
    return write_lake(FILES)


def test_stage_lake_events_finds_late_events(spark, small_lake):
    from hourlake.plans.daily import stage_lake_events

    staged = stage_lake_events(spark, small_lake, "2026-01-01", "2026-01-01", dt.datetime(2026, 2, 1))
    # Id 7 happened on January 1 but sits in a January 2 file.
    assert sorted(r.id for r in staged.collect()) == ["1", "2", "3", "3", "4", "7"]

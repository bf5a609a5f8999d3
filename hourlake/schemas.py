"""Schemas of the lake, the events table and the reports."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of a raw event that staging reads from an archive line.  Unknown
# fields are ignored; absent ones become null.  `id` is read as text, so a
# JSON number arrives as its decimal digits.
RAW_EVENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("repo", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("actor", T.StructType([T.StructField("login", T.StringType())])),
        T.StructField("created_at", T.StringType()),
    ]
)

# Lake partitions, as directory names year=YYYY/month=MM/day=DD.
LAKE_PARTITIONS = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)

# The flat events table, keyed by id and partitioned by date.
EVENTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("actor_login", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("date", T.DateType()),
        T.StructField("hour", T.LongType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENTS.fields]

# Event types that count as engagement, with the report column of each.
ENGAGEMENT_TYPES = {
    "PullRequestEvent": "pr_events",
    "IssuesEvent": "issue_events",
    "IssueCommentEvent": "issue_comment_events",
    "PullRequestReviewCommentEvent": "pr_review_comment_events",
}

# Fields the staging schema declares at the top level of an archive line.
DECLARED_FIELDS = ("id", "type", "repo", "actor", "created_at")

# Hourly slots: one row per (date, hour) with its archive name and lake path.
MANIFEST = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("hour", T.LongType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("rel_path", T.StringType()),
    ]
)

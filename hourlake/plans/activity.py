"""Activity analytics over the raw events extract.

Most of these start from the *current events*: ``raw_events`` reduced to one
row per id, the copy read last.  Only the columns a report needs are carried
into that deduplication, so large payloads are shuffled only by the reports
that read them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourlake.functions.engagement import is_engagement, pct_half_up
from hourlake.functions.text import is_canonical_type, login_looks_automated
from hourlake.functions.time import parse_event_time, utc_date, utc_hour
from hourlake.operators.dedup import keep_last
from hourlake.operators.engagement import top_by
from hourlake.operators.sessions import gaps
from hourlake.operators.events import READ_POSITION
from hourlake.session import use_utc
from hourlake.sources.tables import read_table

RAW_TABLE = "raw_events"

# Shared SQL prelude: the last-read copy of each id.
CURRENT_SQL = """
cur AS (
  SELECT * FROM raw_events
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_date DESC, file_hour DESC, line_no DESC) = 1
)"""

ENGAGEMENT_IN_SQL = (
    "('PullRequestEvent', 'IssuesEvent', 'IssueCommentEvent', 'PullRequestReviewCommentEvent')"
)


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables, RAW_TABLE)


def current_events(raw: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """One row per id, the copy read last, with only the given columns.

    `columns` maps output names to expressions over the raw row; the event
    time text is parsed after deduplication, on one row per id.
    """
    narrow = raw.select("id", *READ_POSITION, *[c.alias(n) for n, c in columns.items()])
    return keep_last(narrow, ["id"], READ_POSITION)


def _timed(df: DataFrame) -> DataFrame:
    return df.withColumn("event_time", parse_event_time(F.col("created_at")))


# --- lake delivery quality --------------------------------------------------


def duplicate_id_report(spark: SparkSession, tables: str) -> DataFrame:
    """Ids delivered more than once, with how many copies and variants.

    Copies are compared on type, login, repository name, event-time text
    and a SHA-256 digest of the payload, so a copy's large payload is not
    shuffled whole.
    """
    raw = _raw(spark, tables)
    variant = F.struct(
        F.col("type"), F.col("actor.login"), F.col("repo.name"), F.col("created_at"),
        F.sha2(F.col("payload"), 256),
    )
    return (
        raw.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(variant).alias("variants"),
            F.min("file_date").alias("first_file_date"),
            F.max("file_date").alias("last_file_date"),
        )
        .where(F.col("copies") > 1)
    )


DUPLICATE_ID_REPORT_SQL = """
SELECT id, count(*) AS copies,
       count(DISTINCT (type, actor.login, repo.name, created_at, payload)) AS variants,
       min(file_date) AS first_file_date, max(file_date) AS last_file_date
FROM raw_events GROUP BY id HAVING count(*) > 1
"""


def type_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Every type spelling with its frequency and whether it is the usual form."""
    return (
        _raw(spark, tables)
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("canonical", is_canonical_type(F.col("type")))
    )


TYPE_VOCABULARY_SQL = """
SELECT type, count(*) AS events,
       CASE WHEN type IS NULL THEN NULL ELSE regexp_full_match(type, '[A-Z][A-Za-z]*Event') END AS canonical
FROM raw_events GROUP BY type
"""


def late_arrival_report(spark: SparkSession, tables: str) -> DataFrame:
    """Rows by the lag, in whole hours, between event hour and file hour."""
    raw = _raw(spark, tables).where(F.col("created_at").isNotNull())
    ts = parse_event_time(F.col("created_at"))
    file_hour_index = F.unix_date(F.col("file_date")).cast("long") * 24 + F.col("file_hour")
    event_hour_index = F.floor(F.unix_seconds(ts) / 3600)
    lagged = raw.select("id", (file_hour_index - event_hour_index).cast("long").alias("lag_hours"))
    return lagged.groupBy("lag_hours").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids")
    )


LATE_ARRIVAL_REPORT_SQL = """
SELECT ((file_date - DATE '1970-01-01') * 24 + file_hour
        - floor(epoch(created_at::TIMESTAMPTZ) / 3600))::BIGINT AS lag_hours,
       count(*) AS rows, count(DISTINCT id) AS distinct_ids
FROM raw_events WHERE created_at IS NOT NULL GROUP BY 1
"""


def repo_name_case_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Repository names spelled in more than one letter case."""
    raw = _raw(spark, tables).where(F.col("repo.name").isNotNull())
    return (
        raw.groupBy(F.lower(F.col("repo.name")).alias("lower_name"))
        .agg(
            F.array_sort(F.collect_set(F.col("repo.name"))).alias("spellings"),
            F.count(F.lit(1)).alias("events"),
        )
        .where(F.size("spellings") >= 2)
    )


REPO_NAME_CASE_CONFLICTS_SQL = """
SELECT lower(repo.name) AS lower_name, list_sort(list_distinct(list(repo.name))) AS spellings,
       count(*) AS events
FROM raw_events WHERE repo.name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT repo.name) >= 2
"""


# --- actors -----------------------------------------------------------------


def _actor_events(raw: DataFrame) -> DataFrame:
    """Current events with a parsed event time; null time and null actor dropped."""
    cur = current_events(
        raw,
        {
            "actor_id": F.col("actor.id"),
            "actor_login": F.col("actor.login"),
            "actor_present": F.col("actor").isNotNull(),
            "repo_id": F.col("repo.id"),
            "type": F.col("type"),
            "created_at": F.col("created_at"),
        },
    )
    return _timed(cur.where(F.col("created_at").isNotNull() & F.col("actor_present")))


def _actor_summary(raw: DataFrame) -> DataFrame:
    ev = _actor_events(raw)
    latest = F.struct(F.col("event_time"), *[F.col(c) for c in READ_POSITION])
    return ev.groupBy("actor_id").agg(
        F.max_by(F.col("actor_login"), latest).alias("login"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("repo_id").alias("distinct_repos"),
        F.count_if(is_engagement(F.col("type"))).alias("engagement_events"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def actor_activity_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per actor: events, repositories, engagement, first and last activity."""
    return _actor_summary(_raw(spark, tables))


_ACTOR_CUR_SQL = f"""
WITH {CURRENT_SQL.strip()},
ev AS (SELECT *, created_at::TIMESTAMPTZ AS event_time FROM cur
       WHERE created_at IS NOT NULL AND actor IS NOT NULL)
"""

ACTOR_ACTIVITY_SUMMARY_SQL = _ACTOR_CUR_SQL + f"""
SELECT actor.id AS actor_id,
       arg_max(actor.login, (event_time, file_date, file_hour, line_no)) AS login,
       count(*) AS events, count(DISTINCT repo.id) AS distinct_repos,
       count(*) FILTER (WHERE type IN {ENGAGEMENT_IN_SQL}) AS engagement_events,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM ev GROUP BY actor.id
"""


def top_actors_by_engagement(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The k actors with the most engagement events."""
    summary = _actor_summary(_raw(spark, tables)).where(F.col("engagement_events") > 0)
    return top_by(summary, "engagement_events", k, "actor_id").select(
        "actor_id", "login", "engagement_events"
    )


TOP_ACTORS_BY_ENGAGEMENT_SQL = _ACTOR_CUR_SQL + f"""
SELECT actor.id AS actor_id,
       arg_max(actor.login, (event_time, file_date, file_hour, line_no)) AS login,
       count(*) FILTER (WHERE type IN {ENGAGEMENT_IN_SQL}) AS engagement_events
FROM ev GROUP BY actor.id HAVING engagement_events > 0
ORDER BY engagement_events DESC, actor_id ASC LIMIT 20
"""


def actor_inter_event_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Per actor with two or more events: mean and longest gap in seconds.

    Gaps are found per (actor, hour) and between consecutive active hours,
    so no single actor's history is sorted in one task.
    """
    ev = _actor_events(_raw(spark, tables)).select("actor_id", "event_time")
    return gaps(ev, "actor_id", "event_time")


ACTOR_INTER_EVENT_GAPS_SQL = _ACTOR_CUR_SQL + """
, g AS (SELECT actor.id AS actor_id, event_time,
               epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY actor.id ORDER BY event_time) AS gap
        FROM ev)
SELECT actor_id, count(*) AS events,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 / (count(*) - 1) AS mean_gap_seconds,
       floor(max(gap) / 1000000)::BIGINT AS max_gap_seconds
FROM g GROUP BY actor_id HAVING count(*) >= 2
"""


def active_actors_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct actors and events per UTC hour of day."""
    cur = current_events(
        _raw(spark, tables), {"actor_id": F.col("actor.id"), "created_at": F.col("created_at")}
    ).where(F.col("created_at").isNotNull())
    return _timed(cur).groupBy(utc_hour(F.col("event_time")).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("actor_id").alias("distinct_actors")
    )


ACTIVE_ACTORS_BY_HOUR_SQL = f"""
WITH {CURRENT_SQL.strip()}
SELECT hour(created_at::TIMESTAMPTZ AT TIME ZONE 'UTC')::BIGINT AS hour_of_day, count(*) AS events,
       count(DISTINCT actor.id) AS distinct_actors
FROM cur WHERE created_at IS NOT NULL GROUP BY 1
"""


# --- repositories ------------------------------------------------------------


def bot_share_by_repo(spark: SparkSession, tables: str) -> DataFrame:
    """Per repository, the events whose login looks automated by the name rule."""
    cur = current_events(
        _raw(spark, tables),
        {"repo_name": F.col("repo.name"), "actor_login": F.col("actor.login"),
         "created_at": F.col("created_at")},
    ).where(F.col("created_at").isNotNull())
    return (
        cur.groupBy("repo_name")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_if(login_looks_automated(F.col("actor_login"))).alias("bot_like_events"),
        )
        .withColumn("bot_like_pct", pct_half_up(F.col("bot_like_events"), F.col("total_events")))
    )


BOT_SHARE_BY_REPO_SQL = f"""
WITH {CURRENT_SQL.strip()},
s AS (SELECT repo.name AS repo_name, count(*) AS total_events,
             count(*) FILTER (WHERE contains(actor.login, 'bot')) AS bot_like_events
      FROM cur WHERE created_at IS NOT NULL GROUP BY 1)
SELECT *, ((bot_like_events * 20000 + total_events) // (2 * total_events))::DOUBLE / 100 AS bot_like_pct FROM s
"""


def _repo_events(raw: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    cols = {"repo_name": F.col("repo.name"), "repo_id": F.col("repo.id"),
            "type": F.col("type"), "created_at": F.col("created_at")}
    cols.update(extra or {})
    cur = current_events(raw, cols).where(F.col("created_at").isNotNull())
    return _timed(cur)


def repo_daily_cumulative(spark: SparkSession, tables: str) -> DataFrame:
    """Per repository and day, the day's events and the running total.

    The running sum is a window over one row per (repository, day), so its
    partitions hold at most one row per day of the archive.
    """
    ev = _repo_events(_raw(spark, tables)).where(F.col("repo_name").isNotNull())
    daily = ev.groupBy("repo_name", utc_date(F.col("event_time")).alias("date")).agg(
        F.count(F.lit(1)).alias("events")
    )
    running = Window.partitionBy("repo_name").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_events", F.sum("events").over(running).cast("long"))


REPO_DAILY_CUMULATIVE_SQL = f"""
WITH {CURRENT_SQL.strip()},
d AS (SELECT repo.name AS repo_name, (created_at::TIMESTAMPTZ AT TIME ZONE 'UTC')::DATE AS date, count(*) AS events
      FROM cur WHERE created_at IS NOT NULL AND repo.name IS NOT NULL GROUP BY 1, 2)
SELECT repo_name, date, events,
       sum(events) OVER (PARTITION BY repo_name ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
         AS cumulative_events
FROM d
"""


def daily_top_repositories(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Per day, the repositories ranked 1..k by engagement events, ties sharing a rank.

    Ranks come from a histogram of counts per day rather than a window over
    all of a day's repositories: a count's rank is 1 plus the number of
    repositories with a larger count that day.  Only the winning (day,
    count) pairs, at most k per day, are joined back.
    """
    ev = _repo_events(_raw(spark, tables)).where(F.col("repo_name").isNotNull())
    per_repo = (
        ev.where(is_engagement(F.col("type")))
        .groupBy(utc_date(F.col("event_time")).alias("date"), "repo_name")
        .agg(F.count(F.lit(1)).alias("engagement_events"))
    )
    hist = per_repo.groupBy("date", "engagement_events").agg(F.count(F.lit(1)).alias("repos"))
    above = Window.partitionBy("date").orderBy(F.col("engagement_events").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = hist.withColumn(
        "rank", (F.coalesce(F.sum("repos").over(above), F.lit(0)) + 1).cast("int")
    ).where(F.col("rank") <= k)
    return per_repo.join(ranks.select("date", "engagement_events", "rank"), ["date", "engagement_events"]).select(
        "date", "repo_name", "engagement_events", "rank"
    )


DAILY_TOP_REPOSITORIES_SQL = f"""
WITH {CURRENT_SQL.strip()},
p AS (SELECT (created_at::TIMESTAMPTZ AT TIME ZONE 'UTC')::DATE AS date, repo.name AS repo_name, count(*) AS engagement_events
      FROM cur WHERE created_at IS NOT NULL AND repo.name IS NOT NULL AND type IN {ENGAGEMENT_IN_SQL}
      GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY date ORDER BY engagement_events DESC)::INTEGER AS rank FROM p)
SELECT * FROM r WHERE rank <= 5
"""


def new_repositories_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """How many repositories (by id) have their first event on each day."""
    ev = _repo_events(_raw(spark, tables)).where(F.col("repo_id").isNotNull())
    first = ev.groupBy("repo_id").agg(F.min("event_time").alias("first_time"))
    return first.groupBy(utc_date(F.col("first_time")).alias("date")).agg(F.count(F.lit(1)).alias("new_repos"))


NEW_REPOSITORIES_PER_DAY_SQL = f"""
WITH {CURRENT_SQL.strip()},
f AS (SELECT repo.id, min(created_at::TIMESTAMPTZ) AS t FROM cur
      WHERE created_at IS NOT NULL AND repo.id IS NOT NULL GROUP BY 1)
SELECT (t AT TIME ZONE 'UTC')::DATE AS date, count(*) AS new_repos FROM f GROUP BY 1
"""


def hourly_event_series(
    spark: SparkSession, tables: str, start=dt.datetime(2026, 1, 1), hours: int = 744
) -> DataFrame:
    """A gap-free hourly series of events over a month, zero for silent hours.

    Events are counted per hour first; the hour grid (one row per hour of
    the period) is then left-joined to those counts.
    """
    ev = _repo_events(_raw(spark, tables))
    first = int(start.replace(tzinfo=dt.timezone.utc).timestamp())
    last = first + hours * 3600
    secs = F.unix_seconds(F.col("event_time"))
    counts = (
        ev.where((secs >= first) & (secs < last))
        .groupBy((F.floor(secs / 3600) * 3600).alias("hour_secs"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(is_engagement(F.col("type"))).alias("engagement_events"),
        )
    )
    grid = spark.range(first, last, 3600).withColumnRenamed("id", "hour_secs")
    return grid.join(counts, "hour_secs", "left").select(
        F.timestamp_seconds(F.col("hour_secs")).alias("hour_start"),
        F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"),
        F.coalesce(F.col("engagement_events"), F.lit(0)).cast("long").alias("engagement_events"),
    )


HOURLY_EVENT_SERIES_SQL = f"""
WITH {CURRENT_SQL.strip()},
e AS (SELECT date_trunc('hour', created_at::TIMESTAMPTZ AT TIME ZONE 'UTC') AS h, type FROM cur
      WHERE created_at IS NOT NULL),
grid AS (SELECT unnest(generate_series(TIMESTAMP '2026-01-01 00:00:00', TIMESTAMP '2026-01-31 23:00:00',
                                       INTERVAL 1 HOUR)) AS h)
SELECT (grid.h AT TIME ZONE 'UTC') AS hour_start, count(e.h) AS events,
       count(*) FILTER (WHERE e.type IN {ENGAGEMENT_IN_SQL}) AS engagement_events
FROM grid LEFT JOIN e ON grid.h = e.h GROUP BY grid.h
"""


def trending_repositories(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """Repositories whose events grew most from Jan 18-24 to Jan 25-31."""
    ev = _repo_events(_raw(spark, tables)).where(F.col("repo_name").isNotNull())
    day = utc_date(F.col("event_time"))
    recent = day.between(F.lit(dt.date(2026, 1, 25)), F.lit(dt.date(2026, 1, 31)))
    previous = day.between(F.lit(dt.date(2026, 1, 18)), F.lit(dt.date(2026, 1, 24)))
    growth = (
        ev.where(recent | previous)
        .groupBy("repo_name")
        .agg(F.count_if(recent).alias("recent_events"), F.count_if(previous).alias("previous_events"))
        .withColumn("growth", F.col("recent_events") - F.col("previous_events"))
        .where(F.col("growth") > 0)
    )
    return top_by(growth, "growth", k, "repo_name")


TRENDING_REPOSITORIES_SQL = f"""
WITH {CURRENT_SQL.strip()},
e AS (SELECT repo.name AS repo_name, (created_at::TIMESTAMPTZ AT TIME ZONE 'UTC')::DATE AS d FROM cur
      WHERE created_at IS NOT NULL AND repo.name IS NOT NULL),
g AS (SELECT repo_name,
             count(*) FILTER (WHERE d BETWEEN DATE '2026-01-25' AND DATE '2026-01-31') AS recent_events,
             count(*) FILTER (WHERE d BETWEEN DATE '2026-01-18' AND DATE '2026-01-24') AS previous_events
      FROM e GROUP BY 1)
SELECT *, recent_events - previous_events AS growth FROM g WHERE recent_events - previous_events > 0
ORDER BY growth DESC, repo_name ASC LIMIT 20
"""


# --- payload-based reports -----------------------------------------------------

_COMMITS_SCHEMA = "array<struct<author:struct<email:string>>>"


def push_commit_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per repository: pushes, commits carried, the largest push, distinct authors."""
    cur = current_events(
        _raw(spark, tables),
        {"type": F.col("type"), "repo_name": F.col("repo.name"),
         "commits_json": F.get_json_object(F.col("payload"), "$.commits")},
    ).where((F.col("type") == "PushEvent") & F.col("repo_name").isNotNull())
    n = F.coalesce(F.json_array_length(F.col("commits_json")), F.lit(0))
    emails = F.when(
        F.json_array_length(F.col("commits_json")).isNotNull(),
        F.transform(F.from_json(F.col("commits_json"), _COMMITS_SCHEMA), lambda c: c["author"]["email"]),
    )
    pushes = cur.select("repo_name", n.cast("long").alias("commits"), emails.alias("emails"))
    per_repo = pushes.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("pushes"),
        F.sum("commits").alias("commits"),
        F.max("commits").alias("max_commits"),
    )
    authors = (
        pushes.select("repo_name", F.explode("emails").alias("email"))
        .where(F.col("email").isNotNull())
        .groupBy("repo_name")
        .agg(F.count_distinct("email").alias("distinct_authors"))
    )
    return per_repo.join(authors, "repo_name", "left").select(
        "repo_name", "pushes", "commits", "max_commits",
        F.coalesce(F.col("distinct_authors"), F.lit(0)).cast("long").alias("distinct_authors"),
    )


PUSH_COMMIT_STATS_SQL = f"""
WITH {CURRENT_SQL.strip()},
p AS (SELECT repo.name AS repo_name, json_extract(payload, '$.commits') AS c FROM cur
      WHERE type = 'PushEvent' AND repo.name IS NOT NULL),
n AS (SELECT repo_name, CASE WHEN json_type(c) = 'ARRAY' THEN json_array_length(c) ELSE 0 END AS commits, c FROM p),
a AS (SELECT repo_name, count(DISTINCT e) AS distinct_authors FROM (
        SELECT repo_name, unnest(json_extract_string(c, '$[*].author.email')) AS e FROM n WHERE json_type(c) = 'ARRAY')
      WHERE e IS NOT NULL GROUP BY 1)
SELECT n.repo_name, count(*) AS pushes, sum(commits)::BIGINT AS commits, max(commits)::BIGINT AS max_commits,
       coalesce(any_value(a.distinct_authors), 0) AS distinct_authors
FROM n LEFT JOIN a USING (repo_name) GROUP BY n.repo_name
"""


def issue_pr_action_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Issue and pull-request events by payload action."""
    cur = current_events(
        _raw(spark, tables),
        {"type": F.col("type"), "action": F.get_json_object(F.col("payload"), "$.action")},
    )
    return (
        cur.where(F.col("type").isin("IssuesEvent", "PullRequestEvent"))
        .groupBy("type", "action")
        .agg(F.count(F.lit(1)).alias("events"))
    )


ISSUE_PR_ACTION_BREAKDOWN_SQL = f"""
WITH {CURRENT_SQL.strip()}
SELECT type, json_extract_string(payload, '$.action') AS action, count(*) AS events
FROM cur WHERE type IN ('IssuesEvent', 'PullRequestEvent') GROUP BY 1, 2
"""


def pull_request_merge_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Per repository, closed pull requests and how many were merged."""
    pr = F.from_json(F.col("payload"), "struct<action:string,pull_request:struct<merged:boolean>>")
    cur = current_events(
        _raw(spark, tables),
        {"type": F.col("type"), "repo_name": F.col("repo.name"),
         "action": F.get_json_object(F.col("payload"), "$.action"),
         "merged": pr["pull_request"]["merged"]},
    ).where(
        (F.col("type") == "PullRequestEvent") & (F.col("action") == "closed") & F.col("repo_name").isNotNull()
    )
    return (
        cur.groupBy("repo_name")
        .agg(F.count(F.lit(1)).alias("closed_prs"), F.count_if(F.col("merged")).alias("merged_prs"))
        .withColumn("merge_pct", pct_half_up(F.col("merged_prs"), F.col("closed_prs")))
    )


PULL_REQUEST_MERGE_RATE_SQL = f"""
WITH {CURRENT_SQL.strip()},
s AS (SELECT repo.name AS repo_name, count(*) AS closed_prs,
             count(*) FILTER (WHERE json_extract(payload, '$.pull_request.merged') = 'true'::JSON) AS merged_prs
      FROM cur WHERE type = 'PullRequestEvent' AND json_extract_string(payload, '$.action') = 'closed'
        AND repo.name IS NOT NULL GROUP BY 1)
SELECT *, ((merged_prs * 20000 + closed_prs) // (2 * closed_prs))::DOUBLE / 100 AS merge_pct FROM s
"""


def comment_length_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per repository, issue and review comments and their length in code points."""
    cur = current_events(
        _raw(spark, tables),
        {"type": F.col("type"), "repo_name": F.col("repo.name"),
         "body": F.get_json_object(F.col("payload"), "$.comment.body")},
    ).where(
        F.col("type").isin("IssueCommentEvent", "PullRequestReviewCommentEvent")
        & F.col("body").isNotNull()
        & F.col("repo_name").isNotNull()
    )
    chars = F.length(F.col("body"))
    return cur.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("comments"),
        F.avg(chars).alias("avg_chars"),
        F.max(chars).cast("long").alias("max_chars"),
    )


COMMENT_LENGTH_STATS_SQL = f"""
WITH {CURRENT_SQL.strip()},
c AS (SELECT repo.name AS repo_name, json_extract_string(payload, '$.comment.body') AS body FROM cur
      WHERE type IN ('IssueCommentEvent', 'PullRequestReviewCommentEvent') AND repo.name IS NOT NULL)
SELECT repo_name, count(*) AS comments, avg(length(body)) AS avg_chars, max(length(body))::BIGINT AS max_chars
FROM c WHERE body IS NOT NULL GROUP BY 1
"""


# --- organisations ---------------------------------------------------------------


def org_activity_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per owning organisation: events, repositories, actors and engagement.

    Over the current events (last read copy of each id) with a non-null
    org.id; the login is the one on the organisation's last read event.
    """
    cur = current_events(
        _raw(spark, tables),
        {"org_id": F.col("org.id"), "org_login": F.col("org.login"), "repo_id": F.col("repo.id"),
         "actor_id": F.col("actor.id"), "type": F.col("type")},
    ).where(F.col("org_id").isNotNull())
    latest = F.struct(*[F.col(c) for c in READ_POSITION])
    return cur.groupBy("org_id").agg(
        F.max_by("org_login", latest).alias("org_login"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("repo_id").alias("repos"),
        F.count_distinct("actor_id").alias("actors"),
        F.count_if(is_engagement(F.col("type"))).alias("engagement_events"),
    )


ORG_ACTIVITY_SUMMARY_SQL = f"""
WITH {CURRENT_SQL.strip()}
SELECT org.id AS org_id, arg_max(org.login, (file_date, file_hour, line_no)) AS org_login, count(*) AS events,
       count(DISTINCT repo.id) AS repos, count(DISTINCT actor.id) AS actors,
       count(*) FILTER (WHERE type IN {ENGAGEMENT_IN_SQL}) AS engagement_events
FROM cur WHERE org.id IS NOT NULL GROUP BY org.id
"""


def repo_newcomers_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per repository and UTC day, the actors whose first event in that repository falls on that day.

    Over the current events with an event time, a repository name and an
    actor id.  One grouped pass finds each (repository, actor) pair's first
    time; a second counts them per repository and day.
    """
    ev = _repo_events(_raw(spark, tables), {"actor_id": F.col("actor.id")}).where(
        F.col("repo_name").isNotNull() & F.col("actor_id").isNotNull())
    first = ev.groupBy("repo_name", "actor_id").agg(F.min("event_time").alias("first_time"))
    return first.groupBy("repo_name", utc_date(F.col("first_time")).alias("date")).agg(
        F.count(F.lit(1)).alias("newcomers"))


REPO_NEWCOMERS_PER_DAY_SQL = f"""
WITH {CURRENT_SQL.strip()},
f AS (SELECT repo.name AS repo_name, actor.id AS actor_id, min(created_at::TIMESTAMPTZ) AS t FROM cur
      WHERE created_at IS NOT NULL AND repo.name IS NOT NULL AND actor.id IS NOT NULL GROUP BY 1, 2)
SELECT repo_name, (t AT TIME ZONE 'UTC')::DATE AS date, count(*) AS newcomers FROM f GROUP BY 1, 2
"""

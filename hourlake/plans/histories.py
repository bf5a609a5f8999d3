"""What became of repositories, pull requests and contributors over time, and whom projects rest on.

All reports start from the current events: one row per event id, the copy read last,
with its event time.  Rows without an event time are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourlake.functions.engagement import is_engagement, pct_half_up
from hourlake.functions.time import parse_event_time, utc_date, utc_hour
from hourlake.operators.events import READ_POSITION
from hourlake.operators.medians import exact_medians
from hourlake.plans.activity import CURRENT_SQL, ENGAGEMENT_IN_SQL, current_events
from hourlake.session import use_utc
from hourlake.sources.tables import read_table

HOUR_MICROS = 3_600_000_000


def _timed_events(spark: SparkSession, tables: str, columns: dict[str, Column]) -> DataFrame:
    """Current events with the given columns and ``event_time``."""
    use_utc(spark)
    raw = read_table(spark, tables, "raw_events")
    events = current_events(raw, {**columns, "created_at": F.col("created_at")}).where(F.col("created_at").isNotNull())
    return events.withColumn("event_time", parse_event_time(F.col("created_at"))).drop("created_at")


def _monday(time: Column) -> Column:
    return F.date_trunc("week", utc_date(time)).cast("date")


def name_periods(events: DataFrame, item: str, name: str, time: str, ties: list[str]) -> DataFrame:
    """Runs of equal neighbouring names per item, in order of time.

    Returns the item, ``period`` from 1, the name, ``valid_from``, ``valid_to`` (the next
    period's start, null for the last) and ``events``.  Runs are found within each
    hour first and joined where they continue, so an item with very many rows is
    spread over as many tasks as it has active hours.
    """
    bucket = events.withColumn("hour", F.floor(F.unix_seconds(time) / 3600))
    begins = lambda window: F.coalesce(F.col(name) != F.lag(name).over(window), F.lit(True)).cast("int")
    in_hour = Window.partitionBy(item, "hour").orderBy(time, *ties)
    runs = (
        bucket.withColumn("begins", begins(in_hour))
        .withColumn("run", F.sum("begins").over(in_hour))
        .groupBy(item, "hour", "run")
        .agg(F.first(name).alias(name), F.min(time).alias("valid_from"), F.count(F.lit(1)).alias("events"))
    )
    in_item = Window.partitionBy(item).orderBy("hour", "run")
    periods = (
        runs.withColumn("begins", begins(in_item))
        .withColumn("period", F.sum("begins").over(in_item).cast("int"))
        .groupBy(item, "period")
        .agg(F.first(name).alias(name), F.min("valid_from").alias("valid_from"), F.sum("events").alias("events"))
    )
    following = F.lead("valid_from").over(Window.partitionBy(item).orderBy("period"))
    return periods.select(item, "period", name, "valid_from", following.alias("valid_to"), "events")


def repository_name_history(spark: SparkSession, tables: str) -> DataFrame:
    """Which name each repository carried from when to when.

    A name that returns after another one starts a new period; another letter case is
    another name.  Lets reports grouped by name follow renamed repositories.
    """
    events = _timed_events(spark, tables, {"repo_id": F.col("repo.id"), "repo_name": F.col("repo.name")})
    named = events.where("repo_id is not null and repo_name is not null")
    return name_periods(named, "repo_id", "repo_name", "event_time", list(READ_POSITION))


_EVENTS_SQL = f"""
WITH {CURRENT_SQL.strip()},
ev AS (SELECT *, created_at::TIMESTAMPTZ AS event_time,
              date_trunc('week', created_at::TIMESTAMPTZ AT TIME ZONE 'UTC')::DATE AS week
       FROM cur WHERE created_at IS NOT NULL)"""

REPOSITORY_NAME_HISTORY_SQL = f"""{_EVENTS_SQL},
o AS (SELECT repo.id AS repo_id, repo.name AS repo_name, event_time,
             row_number() OVER (PARTITION BY repo.id ORDER BY event_time, file_date, file_hour, line_no) AS place
      FROM ev WHERE repo.id IS NOT NULL AND repo.name IS NOT NULL),
b AS (SELECT *, (lag(repo_name) OVER (PARTITION BY repo_id ORDER BY place) IS DISTINCT FROM repo_name)::INT AS begins FROM o),
r AS (SELECT *, sum(begins) OVER (PARTITION BY repo_id ORDER BY place)::INTEGER AS period FROM b),
p AS (SELECT repo_id, period, any_value(repo_name) AS repo_name, min(event_time) AS valid_from, count(*) AS events
      FROM r GROUP BY 1, 2)
SELECT repo_id, period, repo_name, valid_from, lead(valid_from) OVER (PARTITION BY repo_id ORDER BY period) AS valid_to, events
FROM p
"""


def opened_and_closed(events: DataFrame, keys: list[str]) -> DataFrame:
    """When each item was first opened, and first closed after that (null if never).

    Takes ``action`` and ``event_time``.  Items without an opening are left out.
    """
    opened = events.where("action = 'opened'").groupBy(*keys).agg(F.min("event_time").alias("opened"))
    closings = events.where("action = 'closed'").select(*keys, "event_time").join(opened, keys)
    closed = closings.where("event_time >= opened").groupBy(*keys).agg(F.min("event_time").alias("closed"))
    return opened.join(closed, keys, "left")


def pull_request_turnaround(spark: SparkSession, tables: str, numbers: int | None = 5) -> DataFrame:
    """Per repository, how many pull requests were opened and closed, and the median hours between.

    With ``numbers``, pull requests whose numbers are equal modulo it count as one, for
    samples of the archive in which a number hardly comes twice; ``None`` keeps them apart.
    """
    payload = F.from_json("payload", "action string, number bigint")
    payload = F.when(F.col("type") == "PullRequestEvent", payload)
    events = _timed_events(
        spark, tables, {"repo_id": F.col("repo.id"), "action": payload["action"], "number": payload["number"]}
    ).where("repo_id is not null and number is not null")
    if numbers:
        events = events.withColumn("number", F.col("number") % numbers)
    pulls = opened_and_closed(events, ["repo_id", "number"])
    pulls = pulls.withColumn("micros", F.unix_micros("closed") - F.unix_micros("opened"))
    counts = pulls.groupBy("repo_id").agg(F.count("opened").alias("opened_prs"), F.count("closed").alias("closed_prs"))
    medians = exact_medians(pulls, ["repo_id"], "micros", HOUR_MICROS)
    return counts.join(medians, "repo_id", "left").select(
        "repo_id", "opened_prs", "closed_prs", (F.col("median") / HOUR_MICROS).alias("median_hours")
    )


PULL_REQUEST_TURNAROUND_SQL = f"""{_EVENTS_SQL},
e AS (SELECT repo.id AS repo_id, json_extract_string(payload, '$.number')::BIGINT % 5 AS number,
             json_extract_string(payload, '$.action') AS action, event_time
      FROM ev WHERE type = 'PullRequestEvent' AND repo.id IS NOT NULL
        AND json_type(payload, '$.number') IN ('UBIGINT', 'BIGINT')),
o AS (SELECT repo_id, number, min(event_time) AS opened FROM e WHERE action = 'opened' GROUP BY 1, 2),
p AS (SELECT o.repo_id, o.number, o.opened, min(e.event_time) AS closed
      FROM o LEFT JOIN e ON e.repo_id = o.repo_id AND e.number = o.number AND e.action = 'closed' AND e.event_time >= o.opened
      GROUP BY 1, 2, 3)
SELECT repo_id, count(*) AS opened_prs, count(closed) AS closed_prs,
       median((epoch_us(closed) - epoch_us(opened)) / 3600000000.0) AS median_hours
FROM p GROUP BY 1
"""


def contributor_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Of the actors who first appear in a week, how many are active in each later week.

    Every cohort has a row for each week up to the last one with events, also where
    nobody of it was active.
    """
    events = _timed_events(spark, tables, {"actor_id": F.col("actor.id")}).where("actor_id is not null")
    # An actor has at most one row a week from here on.
    weeks = events.select("actor_id", _monday(F.col("event_time")).alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("actor_id")).alias("cohort_week")
    active = weeks.select("week", first).groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_actors"))
    after = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after")
    active = active.select("cohort_week", after, "active_actors", F.max("week").over(Window.partitionBy()).alias("last"))
    cohorts = active.where("weeks_after = 0").select(
        "cohort_week", F.col("active_actors").alias("cohort_actors"),
        F.explode(F.sequence(F.lit(0), (F.datediff("last", "cohort_week") / 7).cast("int"))).alias("weeks_after"),
    )
    full = cohorts.join(active.drop("last"), ["cohort_week", "weeks_after"], "left").fillna(0, "active_actors")
    return full.select(
        "cohort_week", "weeks_after", "cohort_actors", "active_actors",
        pct_half_up(F.col("active_actors"), F.col("cohort_actors")).alias("retention_pct"),
    )


CONTRIBUTOR_RETENTION_SQL = f"""{_EVENTS_SQL},
w AS (SELECT DISTINCT actor.id AS actor_id, week FROM ev WHERE actor.id IS NOT NULL),
f AS (SELECT actor_id, min(week) AS cohort_week FROM w GROUP BY 1),
c AS (SELECT cohort_week, count(*) AS cohort_actors FROM f GROUP BY 1),
g AS (SELECT cohort_week, cohort_actors, unnest(range(0, ((SELECT max(week) FROM w) - cohort_week) // 7 + 1))::INTEGER AS weeks_after FROM c),
a AS (SELECT cohort_week, (week - cohort_week) // 7 AS weeks_after, count(*) AS n FROM w JOIN f USING (actor_id) GROUP BY 1, 2)
SELECT cohort_week, weeks_after, cohort_actors, coalesce(n, 0) AS active_actors,
       ((coalesce(n, 0) * 20000 + cohort_actors) // (2 * cohort_actors))::DOUBLE / 100 AS retention_pct
FROM g LEFT JOIN a USING (cohort_week, weeks_after)
"""


def actor_repo_churn(spark: SparkSession, tables: str) -> DataFrame:
    """Per actor, the repositories they were active in during one week and silent in the next.

    The latest week with events has no next week yet and gives no rows.  Who returns and
    falls silent again gets a row each time.
    """
    events = _timed_events(
        spark, tables,
        {"actor_id": F.col("actor.id"), "repo_id": F.col("repo.id"), "login": F.col("actor.login"), "repo_name": F.col("repo.name")},
    ).where("actor_id is not null and repo_id is not null")
    keys = ["actor_id", "repo_id", "week_start"]
    last = F.max_by(F.struct("login", "repo_name"), F.struct("event_time", *READ_POSITION)).alias("at_last")
    weekly = events.withColumn("week_start", _monday(F.col("event_time"))).groupBy(*keys).agg(
        last, F.count(F.lit(1)).alias("events"), F.max("event_time").alias("last_event")
    )
    # Weeks that another week of the same actor and repository follows.
    followed = weekly.select("actor_id", "repo_id", F.date_sub("week_start", 7).alias("week_start"))
    latest = events.agg(F.max(_monday(F.col("event_time")))).scalar()
    return weekly.where(F.col("week_start") < latest).join(followed, keys, "left_anti").select(
        *keys, "at_last.login", "at_last.repo_name", "events", "last_event"
    )


ACTOR_REPO_CHURN_SQL = f"""{_EVENTS_SQL},
e AS (SELECT actor.id AS actor_id, repo.id AS repo_id, week, actor.login AS login, repo.name AS repo_name, event_time,
             file_date, file_hour, line_no
      FROM ev WHERE actor.id IS NOT NULL AND repo.id IS NOT NULL),
w AS (SELECT *, count(*) OVER g AS events, row_number() OVER (g ORDER BY event_time DESC, file_date DESC, file_hour DESC, line_no DESC) AS place
      FROM e WINDOW g AS (PARTITION BY actor_id, repo_id, week))
SELECT actor_id, repo_id, week AS week_start, login, repo_name, events, event_time AS last_event
FROM w WHERE place = 1 AND week < (SELECT max(week) FROM e)
  AND (actor_id, repo_id, week + 7) NOT IN (SELECT (actor_id, repo_id, week) FROM e)
"""


def repository_bus_factor(spark: SparkSession, tables: str) -> DataFrame:
    """Per repository, the smallest number of actors who made half of its pushes.

    Actors with equally many pushes are counted together, so that ranking the actors of
    a repository takes a row per number of pushes, however many actors it has.
    """
    columns = {"type": F.col("type"), "repo_id": F.col("repo.id"), "actor_id": F.col("actor.id")}
    pushes = _timed_events(spark, tables, columns).where("type = 'PushEvent' and repo_id is not null and actor_id is not null")
    per_actor = pushes.groupBy("repo_id", "actor_id").agg(F.count(F.lit(1)).alias("each"))
    levels = per_actor.groupBy("repo_id", "each").agg(F.count(F.lit(1)).alias("actors"))
    repository = Window.partitionBy("repo_id")
    busier = repository.orderBy(F.desc("each")).rowsBetween(Window.unboundedPreceding, -1)
    made = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    ranked = levels.withColumn("total", F.col("each") * F.col("actors")).select(
        "*", made("total", repository).alias("pushes"), made("total", busier).alias("before"), made("actors", busier).alias("actors_before")
    )
    # Actors of this level that it takes to reach half, if half is reached within it.
    missing = F.col("pushes") - 2 * F.col("before")
    needed = F.ceil(missing / (2 * F.col("each")))
    reached = (missing > 0) & (needed <= F.col("actors"))
    return ranked.groupBy("repo_id", "pushes").agg(
        F.sum("actors").alias("pushers"),
        F.min(F.when(reached, F.col("actors_before") + needed)).alias("bus_factor"),
        F.max("each").alias("top"),
    ).select("repo_id", "pushes", "pushers", "bus_factor", pct_half_up(F.col("top"), F.col("pushes")).alias("top_pusher_pct"))


REPOSITORY_BUS_FACTOR_SQL = f"""{_EVENTS_SQL},
a AS (SELECT repo.id AS repo_id, actor.id AS actor_id, count(*) AS n FROM ev
      WHERE type = 'PushEvent' AND repo.id IS NOT NULL AND actor.id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER w AS place, sum(n) OVER w AS so_far, sum(n) OVER (PARTITION BY repo_id) AS pushes
      FROM a WINDOW w AS (PARTITION BY repo_id ORDER BY n DESC, actor_id ROWS UNBOUNDED PRECEDING))
SELECT repo_id, pushes::BIGINT AS pushes, count(*) AS pushers,
       min(place) FILTER (WHERE 2 * so_far >= pushes) AS bus_factor,
       ((max(n) * 20000 + pushes) // (2 * pushes))::DOUBLE / 100 AS top_pusher_pct
FROM r GROUP BY repo_id, pushes
"""


def activity_by_actor_clock(spark: SparkSession, tables: str, quiet_hours: int = 8) -> DataFrame:
    """Hourly activity with each actor's hours counted from the start of their quiet time.

    The quiet time is the ``quiet_hours`` in a row with the fewest of an actor's events on
    odd days of the month (the earliest UTC hour of equal ones); only events on even days
    are counted, so the pattern does not prove itself.  Actors without events on odd days
    are left out.
    """
    columns = {"type": F.col("type"), "actor_id": F.col("actor.id")}
    events = _timed_events(spark, tables, columns).where("actor_id is not null")
    odd = F.day(utc_date(F.col("event_time"))) % 2 == 1
    hourly = events.groupBy("actor_id", utc_hour(F.col("event_time")).alias("hour")).agg(
        F.count_if(odd).alias("odd"), F.count_if(~odd).alias("events"),
        F.count_if(~odd & is_engagement(F.col("type"))).alias("engagement_events"),
    )
    # At most 24 rows an actor.
    actors = hourly.groupBy("actor_id").agg(F.collect_list(F.struct("hour", "odd", "events", "engagement_events")).alias("hours"))

    def within(start: Column) -> Column:
        quiet = F.filter("hours", lambda h: F.pmod(h["hour"] - start, F.lit(24)) < quiet_hours)
        return F.aggregate(quiet, F.lit(0).cast("long"), lambda total, h: total + h["odd"])

    starts = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.named_struct(F.lit("odd"), within(h), F.lit("start"), h))
    known = actors.where(F.exists("hours", lambda h: h["odd"] > 0))
    own = known.select(F.array_min(starts)["start"].alias("start"), F.inline("hours")).where("events > 0")
    # An actor has one row for each of their hours, so rows count actors.
    return own.groupBy(F.pmod(F.col("hour") - F.col("start"), F.lit(24)).cast("long").alias("own_hour")).agg(
        F.sum("events").alias("events"), F.sum("engagement_events").alias("engagement_events"), F.count(F.lit(1)).alias("active_actors")
    )


ACTIVITY_BY_ACTOR_CLOCK_SQL = f"""{_EVENTS_SQL},
e AS (SELECT actor.id AS actor_id, type, hour(event_time AT TIME ZONE 'UTC') AS h, day(event_time AT TIME ZONE 'UTC') % 2 = 1 AS odd
      FROM ev WHERE actor.id IS NOT NULL),
q AS (SELECT actor_id, start, count(*) FILTER (WHERE (h - start + 24) % 24 < 8) AS n
      FROM e, range(24) AS r(start) WHERE odd GROUP BY 1, 2),
s AS (SELECT actor_id, start FROM q QUALIFY row_number() OVER (PARTITION BY actor_id ORDER BY n, start) = 1)
SELECT ((h - start + 24) % 24)::BIGINT AS own_hour, count(*) AS events,
       count(*) FILTER (WHERE type IN {ENGAGEMENT_IN_SQL}) AS engagement_events, count(DISTINCT actor_id) AS active_actors
FROM e JOIN s USING (actor_id) WHERE NOT odd GROUP BY 1
"""

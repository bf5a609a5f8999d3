"""Event-time parsing and UTC calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 event time as the archives write it: seconds, an optional
# fraction of up to six digits, and 'Z' or a +HH:MM / -HH:MM offset.
ISO_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"


def is_iso_event_time(text: Column) -> Column:
    """True when the text has the archive's ISO-8601 form and names a real time."""
    return text.rlike(ISO_EVENT_TIME) & F.try_to_timestamp(text).isNotNull()


def parse_event_time(text: Column) -> Column:
    """Parse event-time text to a UTC instant.

    Null stays null.  Text of any other form stops the job, as a load must
    not silently drop or shift events.
    """
    return (
        F.when(text.isNull(), F.lit(None).cast("timestamp"))
        .when(is_iso_event_time(text), F.to_timestamp(text))
        .otherwise(F.raise_error(F.concat(F.lit("unparseable event time: "), text)))
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day, 0-23, as bigint, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("long")


def parse_date(value) -> Column:
    """A date literal from a ``datetime.date`` or ISO text (first ten chars)."""
    if isinstance(value, str):
        return F.to_date(F.lit(value.strip()[:10]))
    return F.lit(value).cast("date")

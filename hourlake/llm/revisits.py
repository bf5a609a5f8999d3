"""Resolve "not modified" captures of web archives to the response they repeat.

A revisit record holds no body: the server said that an earlier copy still holds.
An as-of join by canonical URL finds the latest earlier full response.  So that one
much-captured URL does not gather in one task, the search runs within periods and
then over one row for each period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Headers of a 304 answer that replace those of the stored response (RFC 9110, 15.4.5).
PERMITTED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
#: Query parameters that name a visit, not a page.
TRACKING = "utm_[a-z]+|ref|fbclid|gclid|sessionid"


def canonical_url(url: Column) -> Column:
    """One form for all addresses of a page.

    Drops scheme, ``www.``, default ports, fragments, tracking parameters and final
    slashes, lower-cases the host and sorts the parameters.
    """
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    address = F.regexp_replace(bare, r"\?.*$", "")
    host = F.lower(F.regexp_extract(address, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?([^/]*)", 1))
    path = F.regexp_extract(address, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?[^/]*(.*?)/*$", 1)
    query = F.filter(
        F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
        lambda p: (p != "") & ~p.rlike(f"^(?i:{TRACKING})(=|$)"),
    )
    parameters = F.array_join(F.array_sort(query), "&")
    site = F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), r":(80|443)$", "")
    return F.concat(site, path, F.when(parameters != "", F.concat(F.lit("?"), parameters)).otherwise(""))


def resolve_revisits(records: DataFrame, period: str = "day") -> DataFrame:
    """Find the response behind each revisit record.

    ``records`` has ``record_id``, ``url``, ``captured_at`` (timestamp), ``kind``
    (``response`` or ``revisit``), ``status``, ``headers`` (map, lower-case names) and
    ``digest``.  Returns one row per revisit: ``record_id``, ``url``, ``refers_to``,
    ``outcome``, ``status``, ``digest`` and ``headers``.  The outcome is

    * ``resolved``: the latest earlier response with status 200 agrees with the
      revisit's ETag, Last-Modified and digest as far as both have them; status and
      digest are the response's, permitted headers of the revisit replace its own;
    * ``changed``: a validator differs, so the body is not the one meant;
    * ``missing``: no earlier response, or the revisit has no URL or time.

    Of captures at one time, responses come first and the largest id counts.
    Repeated records each get their row.
    """
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    empty = F.create_map().cast("map<string,string>")
    response = F.when(full, F.struct("record_id", "status", "digest", F.coalesce("headers", empty).alias("headers")))
    events = records.where(full | (F.col("kind") == "revisit")).select(
        "record_id", "url", "captured_at", "kind", "digest", F.coalesce("headers", empty).alias("headers"),
        canonical_url(F.col("url")).alias("page"), F.date_trunc(period, "captured_at").alias("period"),
        response.alias("response"),
    )
    known = F.col("page").isNotNull() & F.col("captured_at").isNotNull()
    order = Window.partitionBy("page", "period").orderBy("captured_at", "kind", "record_id")
    nearby = events.where(known).withColumn("found", F.last("response", ignorenulls=True).over(order))

    periods = nearby.groupBy("page", "period").agg(
        F.max_by("response", F.when(F.col("response").isNotNull(), F.struct("captured_at", "record_id"))).alias("newest")
    )
    earlier = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = periods.select("page", "period", F.last("newest", ignorenulls=True).over(earlier).alias("carried"))
    revisits = nearby.where("kind = 'revisit'").join(carried, ["page", "period"])
    revisits = revisits.withColumn("found", F.coalesce("found", "carried")).drop("carried")
    unknown = events.where(~known & (F.col("kind") == "revisit")).withColumn("found", F.col("response"))

    differs = lambda a, b: F.coalesce(a != b, F.lit(False))
    found = F.col("found")
    changed = differs(F.col("digest"), found["digest"])
    for name in ("etag", "last-modified"):
        changed = changed | differs(F.col("headers")[name], found["headers"][name])
    permitted = F.map_filter("headers", lambda name, _: name.isin(PERMITTED_HEADERS))
    kept = F.map_filter(found["headers"], lambda name, _: ~F.map_contains_key(permitted, name))
    resolved = found.isNotNull() & ~changed
    return revisits.unionByName(unknown).select(
        "record_id",
        "url",
        F.when(resolved, found["record_id"]).alias("refers_to"),
        F.when(resolved, "resolved").when(found.isNotNull(), "changed").otherwise("missing").alias("outcome"),
        F.when(resolved, found["status"]).alias("status"),
        F.when(resolved, found["digest"]).alias("digest"),
        F.when(resolved, F.map_concat(kept, permitted)).otherwise(F.col("headers")).alias("headers"),
    )

"""Resolve "not modified" records of a web archive to the response they stand for.

A crawler that gets status 304 stores a revisit record without a body.  Its page is the
latest earlier full response of the same URL, if the validators of both agree.  The resolved
record has that response's headers, updated by those that a 304 may change.

The search is an as-of join.  Captures of a URL are cut into periods, so that a URL that is
captured all the time is spread over many tasks: a revisit looks in its own period first, and
then in the summary of earlier periods, which has one row for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postgraph.functions.columns import with_once

#: Headers that describe one message and not the stored page; a 304 never updates them.
FIXED_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
    "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
]


def canonical_url(url: Column) -> Column:
    """One spelling for URLs that name the same page.

    Scheme, ``www.``, default port, user, fragment and the case of the host don't count, nor do the order
    of query fields and a slash at the end of the path.
    """
    bare = F.regexp_replace(F.trim(url), r"^(?i:https?:)?//|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^.*@|^www\.|:(?:80|443)?$", "")
    host = F.regexp_replace(host, r"^www\.", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda x: x != "")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _lower_keys(headers: Column) -> Column:
    """Header entries with lower-case names; of a repeated name the last entry stays."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    entries = F.coalesce(entries, F.array().cast("array<struct<key:string,value:string>>"))
    return F.map_from_entries(F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"])))


def merged_headers(stored: Column, update: Column) -> Column:
    """``stored`` updated by the headers of a 304 that may change the stored page."""
    new = F.map_filter(update, lambda k, v: ~k.isin(FIXED_HEADERS) & v.isNotNull())
    return F.map_concat(F.map_filter(stored, lambda k, v: ~F.map_contains_key(new, k)), new)


def _outcome(revisit: Column, response: Column) -> Column:
    """How the validators compare; entity tags count before dates, and weak tags equal strong ones."""
    tag = lambda h: F.regexp_replace(F.trim(F.try_element_at(h, F.lit("etag"))), r"^W/", "")
    date = lambda h: F.trim(F.try_element_at(h, F.lit("last-modified")))
    verdict = lambda same: F.when(same, "resolved").otherwise("changed")
    return (
        F.when(response.isNull(), "no response")
        .when(tag(revisit).isNotNull() & tag(response).isNotNull(), verdict(tag(revisit) == tag(response)))
        .when(date(revisit).isNotNull() & date(response).isNotNull(), verdict(date(revisit) == date(response)))
        .otherwise("no validator")
    )


def resolve_revisits(records: DataFrame, period: str = "day") -> DataFrame:
    """``record_id, page, outcome, response_id, headers`` for every revisit in ``records``.

    ``records`` has ``record_id, url, captured_at, status`` and ``headers`` (a map); 200 marks a full
    response and 304 a revisit.  Earlier means a smaller time, then a smaller id.  ``outcome`` is
    ``resolved``, ``changed`` (validators differ), ``no validator`` (none in common) or ``no
    response`` (none earlier); only resolved revisits have a response and headers.  Records
    without URL or time match nothing.  Repeated rows are answered each; other columns don't matter.
    """
    rows = with_once(records.where(F.col("status").isin(200, 304)), canonical_url(F.col("url")), "page").select(
        "page", F.date_trunc(period, "captured_at").alias("period"), F.struct("captured_at", "record_id").alias("at"),
        (F.col("status") == 200).alias("full"), _lower_keys(F.col("headers")).alias("headers"),
    )
    placed = rows.where("page is not null and at.captured_at is not null")
    found = F.when(F.col("full"), F.struct("at", "headers"))
    # Equal times and ids are the same place, so a row never sees itself or its copies.
    before = Window.partitionBy("page", "period").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    near = placed.withColumn("near", F.last(found, ignorenulls=True).over(before)).where("not full")
    ends = placed.where("full").groupBy("page", "period").agg(F.max_by(F.struct("at", "headers"), "at").alias("end"))
    touched = ends.join(near.select("page", "period").distinct(), ["page", "period"], "full")
    earlier = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = touched.select("page", "period", F.last("end", ignorenulls=True).over(earlier).alias("carried"))
    joined = near.join(carried, ["page", "period"], "left").withColumn("response", F.coalesce("near", "carried"))
    lost = rows.where("not full and (page is null or at.captured_at is null)").select("page", "at", "headers", F.lit(None).cast(joined.schema["response"].dataType).alias("response"))
    judged = joined.select("page", "at", "headers", "response").unionByName(lost).withColumn("outcome", _outcome(F.col("headers"), F.col("response.headers")))
    resolved = F.col("outcome") == "resolved"
    return judged.select(
        F.col("at.record_id").alias("record_id"), "page", "outcome", F.when(resolved, F.col("response.at.record_id")).alias("response_id"),
        F.when(resolved, merged_headers(F.col("response.headers"), F.col("headers"))).alias("headers"),
    )

"""Web archive records: resolves "not modified" revisits to the response that they confirm.

A revisit has no body of its own. It is joined, as of its date, to the latest earlier full response with the
same canonical URL. If their validators agree, the revisit gets that response's body and its headers, updated by those
headers that a 304 may change. An address that holds a large share of all records is split by
hour: only the last response of each hour is carried forward, so no task orders all its records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the body or one connection; a 304 doesn't change the stored ones.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
    "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """Scheme and ``www.`` dropped, host lower-cased, default port, fragment and closing slash removed; null stays null."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://(www\.)?", ""), "#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r":(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*(.*)$", 1), r"/$", ""))


def header_value(block: Column, name: str) -> Column:
    """The value of one header in a raw header block; null if it is missing or empty."""
    value = F.regexp_extract(block, rf"(?im)^{name}[ \t]*:[ \t]*([^\r\n]*?)[ \t]*$", 1)
    return F.when(value != "", value)


def with_header_map(rows: DataFrame, block: str, name: str) -> DataFrame:
    """Adds the headers of a raw block as a map from lower-cased name to value; of repeated names the last counts."""
    lines = F.filter(F.split(F.coalesce(F.col(block), F.lit("")), "\r?\n"), lambda line: F.instr(line, ":") > 1)
    entries = F.transform(lines, lambda line: F.struct(F.lower(F.trim(F.substring_index(line, ":", 1))).alias("name"), F.trim(F.regexp_replace(line, r"^[^:]*:", "")).alias("value")))
    last = F.filter("entries_of_it", lambda e, at: ~F.exists(F.slice("entries_of_it", at + 2, F.size("entries_of_it")), lambda later: later["name"] == e["name"]))
    return rows.withColumn("entries_of_it", entries).withColumn(name, F.map_from_entries(last)).drop("entries_of_it")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolves the revisits of ``records``: record_id, url, captured_at, kind (response or revisit), status, headers (raw block) and body.

    Returns a row for each revisit: record_id, url, captured_at, response_id, outcome, headers (map) and body. outcome is
    ``resolved``; ``changed`` if the latest earlier response has another ETag, or, without ETags, another
    Last-Modified; ``unverified`` if they share no validator; ``missing`` without an earlier response. Only a resolved
    revisit has headers and a body. Full responses are those with status 200. A response captured at the very
    time of a revisit isn't earlier; of responses at one time the highest record_id counts. Records without url or time resolve to ``missing``.
    """
    slim = records.select(
        "record_id", "url", "captured_at", "kind", "status", header_value(F.col("headers"), "etag").alias("etag"), header_value(F.col("headers"), "last-modified").alias("modified"), "headers", canonical_url(F.col("url")).alias("address"), F.date_trunc("hour", "captured_at").alias("hour")
    )
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    response = F.struct("captured_at", "record_id", "etag", "modified")
    marked = slim.where(full | (F.col("kind") == "revisit")).withColumn("response", F.when(full, response))

    hours = marked.where("address is not null and hour is not null").groupBy("address", "hour").agg(F.max("response").alias("last_of_hour"))
    carried = hours.select("address", "hour", F.last("last_of_hour", ignorenulls=True).over(Window.partitionBy("address").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)).alias("from_before"))
    earlier = Window.partitionBy("address", "hour").orderBy(F.unix_micros("captured_at")).rangeBetween(Window.unboundedPreceding, -1)
    revisits = (
        marked.withColumn("same_hour", F.max("response").over(earlier))
        .where("kind = 'revisit'")
        .join(carried, ["address", "hour"], "left")
        .withColumn("found", F.when(F.col("address").isNotNull() & F.col("hour").isNotNull(), F.coalesce("same_hour", "from_before")))
    )
    by_etag, by_date = F.regexp_replace("etag", "^W/", "") == F.regexp_replace(F.col("found.etag"), "^W/", ""), F.col("modified") == F.col("found.modified")
    agrees = F.coalesce(by_etag, by_date)
    outcome = F.when(F.col("found").isNull(), "missing").when(agrees.isNull(), "unverified").when(agrees, "resolved").otherwise("changed")
    judged = revisits.select("record_id", "url", "captured_at", F.col("found.record_id").alias("response_id"), outcome.alias("outcome"), F.col("headers").alias("new_block"))

    bodies = records.where(full).select(F.col("record_id").alias("stored_id"), F.col("headers").alias("stored_block"), "body")
    joined = judged.join(bodies, (F.col("response_id") == F.col("stored_id")) & (F.col("outcome") == "resolved"), "left")
    joined = with_header_map(with_header_map(joined, "new_block", "new_headers"), "stored_block", "stored_headers")
    new = F.map_filter("new_headers", lambda name, _: ~name.isin(*FIXED_HEADERS))
    kept = F.map_filter("stored_headers", lambda name, _: name.isin(*FIXED_HEADERS) | ~F.map_contains_key("new_headers", name))
    return joined.select("record_id", "url", "captured_at", "response_id", "outcome", F.when(F.col("stored_id").isNotNull(), F.map_concat(kept, new)).alias("headers"), "body")

"""URL filters by a temporal join with dated block lists.

List entries say from when a host, domain or path is listed or no longer listed.
They become validity intervals, and every capture is held against the entries that were
active when it was fetched, not against today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.combine import small_side


def intervals(entries: DataFrame) -> DataFrame:
    """``pattern, list, valid_from, valid_to`` from dated entries ``list, pattern, changed_at, listed``.

    An entry holds until the next one of the same list and pattern (``valid_to`` is null for
    the last); of several at one time, a listing wins. Entries without a pattern or a
    time are void. Patterns are compared in lower case, without a final slash.
    """
    pattern = F.rtrim(F.lower("pattern"), F.lit("/"))
    held = entries.where("pattern is not null and changed_at is not null").groupBy("list", pattern.alias("pattern"), "changed_at").agg(F.bool_or("listed").alias("listed"))
    until = F.lead("changed_at").over(Window.partitionBy("list", "pattern").orderBy("changed_at"))
    return held.select("pattern", "list", F.col("changed_at").alias("valid_from"), until.alias("valid_to"), "listed").where("listed").drop("listed")


def url_keys(url: Column, depth: int) -> Column:
    """What a list may name a URL by: its host, each parent domain, and the host with up to ``depth`` path segments.

    The scheme, user, port, query, fragment and a leading ``www.`` do not matter.
    """
    plain = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?|[?#].*$", "")
    host = F.regexp_replace(F.substring_index(plain, "/", 1), r":[0-9]*$", "")
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parts = F.filter(F.slice(F.split(plain, "/"), 2, max(depth, 1)), lambda p: p != "")
    paths = F.transform(parts, lambda p, i: F.concat_ws("/", host, F.slice(parts, 1, i + 1)))
    return F.array_distinct(F.concat(parents, paths) if depth else parents)


def active_entries(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``capture_id, url, fetched_at, lists, blocked`` for every distinct row of ``captures`` (``capture_id, url, fetched_at``).

    ``lists`` names, in order, the lists with an entry for the URL that was active at
    ``fetched_at``: from its date on, until it was taken off. A capture without a URL or a time is on no list.
    """
    held = small_side(intervals(entries))
    depth = held.agg(F.max(F.size(F.split("pattern", "/")) - 1)).first()[0] or 0
    plain = captures.select("capture_id", "url", "fetched_at")
    keys = plain.select("*", F.explode_outer(url_keys(F.col("url"), depth)).alias("key"))
    active = (F.col("key") == held["pattern"]) & (F.col("fetched_at") >= held["valid_from"]) & (held["valid_to"].isNull() | (F.col("fetched_at") < held["valid_to"]))
    found = keys.join(held, active, "left").groupBy("capture_id", "url", "fetched_at").agg(F.array_sort(F.collect_set("list")).alias("lists"))
    return found.withColumn("blocked", F.size("lists") > 0)

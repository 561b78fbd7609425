"""Filtering of web captures by dated URL lists: an as-of join.

A list says on which day an entry came, changed or went. Those changes become intervals in which
an entry was in force, and every capture is judged by the entries in force when it was fetched,
so that a corpus can be filtered again later with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn list changes into intervals: list, entry, action, since, until (exclusive; null: still in force).

    ``changes`` has list, entry, action (block, allow or remove) and changed_at. An entry's change
    holds until its next one in the same list. Of changes at the same time block counts before
    allow before remove. Changes with a null entry, action or time are left out.
    """
    known = changes.select("list", F.lower(F.rtrim(F.trim("entry"), F.lit("/"))).alias("entry"), "action",
                           F.col("changed_at").cast("timestamp").alias("since")) \
        .where("entry is not null and since is not null and action in ('block', 'allow', 'remove')")
    # 'allow' < 'block' < 'remove', so block, the greatest of the first two, needs its own order.
    first = F.when(F.col("action") == "block", 0).when(F.col("action") == "allow", 1).otherwise(2)
    one = known.groupBy("list", "entry", "since").agg(F.min_by("action", first).alias("action"))
    following = F.lead("since").over(Window.partitionBy("list", "entry").orderBy("since"))
    return one.withColumn("until", following).where("action <> 'remove'").select("list", "entry", "action", "since", "until")


def lookup_keys(url: Column) -> Column:
    """The entries that would cover a URL: its host, the domains above it, and the host with each start of its path."""
    host = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]*)", 1))
    path = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#\s]*)", 1)
    labels = F.split(host, r"\.")
    steps = F.filter(F.split(F.lower(path), "/"), lambda s: s != "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    starts = F.transform(steps, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, starts)))


def filter_captures(captures: DataFrame, changes: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    time_col: str = "fetched_at") -> DataFrame:
    """Judge every capture by the list entries in force when it was fetched.

    An entry is a domain, which covers its subdomains, or a host with the start of a path, which
    covers what lies below. The longest entry decides; of equal ones block goes before allow, then
    the first list by name. Returns one row per row of ``captures``: page_id, url, fetched_at,
    blocked, and list, entry and since of the entry that decided, null if none did. A capture with
    a null url or time is covered by no entry. A host with very many captures is a skewed join
    partition, which adaptive execution splits.
    """
    rows = captures.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                           F.col(time_col).cast("timestamp").alias("fetched_at"))
    keys = rows.distinct().select("*", F.explode(lookup_keys(F.col("url"))).alias("entry"))
    active = keys.join(validity_intervals(changes), "entry") \
        .where("since <= fetched_at and (until is null or fetched_at < until)")
    order = F.struct(-F.length("entry"), F.when(F.col("action") == "block", 0).otherwise(1), F.col("list"))
    decided = active.groupBy("page_id", "url", "fetched_at") \
        .agg(F.min_by(F.struct("action", "list", "entry", "since"), order).alias("by"))
    decided = decided.toDF("by_id", "by_url", "by_time", "by")
    same = F.col("page_id").eqNullSafe(F.col("by_id")) & F.col("url").eqNullSafe(F.col("by_url")) \
        & F.col("fetched_at").eqNullSafe(F.col("by_time"))
    return rows.join(decided, same, "left") \
        .select("page_id", "url", "fetched_at", F.coalesce(F.col("by.action") == "block", F.lit(False)).alias("blocked"),
                "by.list", "by.entry", "by.since")

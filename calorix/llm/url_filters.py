"""URL filter lists whose entries come and go: each page is judged by the list of the day it was fetched.

List changes are dated. An entry's changes, in order, give intervals in which it blocks or allows. A
page is compared with the entries for its host, the domains above it and the leading folders of its
path, as they stood at fetch time; the most specific one decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calorix.llm.stages import COMMON_PARTS, stored

ADDRESS = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/:?#]+)(?::\d*)?([^?#]*)"


def host_of(url: Column) -> Column:
    """Lower-case host without a final dot; empty if ``url`` has none."""
    return F.rtrim(F.lower(F.regexp_extract(url, ADDRESS, 1)), F.lit("."))


def folders_of(path: Column) -> Column:
    """Segments of a path, without empty ones."""
    return F.filter(F.split(path, "/"), lambda part: part != "")


def entry_intervals(changes: DataFrame) -> DataFrame:
    """Validity intervals of list entries: ``entry``, ``action``, ``category``, ``valid_from``, ``valid_to``.

    ``changes`` has ``entry`` (a domain, or a domain with leading folders, as in ``example.org/ads``),
    ``changed_at``, ``action`` (``block``, ``allow`` or ``remove``) and ``category``. An interval ends
    where the entry's next change begins; the last one has no end. Of changes at the same time, allow
    beats block and block beats remove. Changes without entry, time or action are ignored.
    """
    parts = F.split_part(F.lower("entry"), F.lit("/"), F.lit(1)), F.regexp_extract("entry", "^[^/]*(/.*)?$", 1)
    named = F.concat_ws("/", F.rtrim(parts[0], F.lit(".")), F.array_join(folders_of(parts[1]), "/"))
    rank = F.when(F.col("action") == "allow", 2).when(F.col("action") == "block", 1).otherwise(0)
    later = Window.partitionBy("entry").orderBy("changed_at")
    known = changes.where("entry is not null and changed_at is not null and action is not null")
    return (
        known.select(F.rtrim(named, F.lit("/")).alias("entry"), "changed_at", "action", "category", rank.alias("rank"))
        .groupBy("entry", "changed_at")
        .agg(F.max(F.struct("rank", "action", "category")).alias("last"))
        .select("entry", "last.action", "last.category", F.col("changed_at").alias("valid_from"),
                F.lead("changed_at").over(later).alias("valid_to"))
        .where("action <> 'remove'")
    )


def entries_for(url: Column, deepest: int) -> Column:
    """All entries that cover ``url``, given the most folders that any entry has."""
    labels = F.split(host_of(url), r"\.")
    folders = F.slice(folders_of(F.regexp_extract(url, ADDRESS, 2)), 1, max(deepest, 1))
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    depths = F.filter(F.sequence(F.lit(0), F.size(folders)), lambda n: n <= deepest)
    return F.flatten(F.transform(domains, lambda domain: F.transform(depths, lambda n: F.concat_ws(
        "/", domain, F.when(n > 0, F.array_join(F.slice(folders, 1, n), "/"))
    ))))


def common_entries(pages: DataFrame, deepest: int) -> DataFrame:
    """``sought`` and ``parts``: entries, listed or not, that so many pages ask for that one task shouldn't join them.

    Top-level domains are the usual case. An entry is common with over a thousandth of all requests, so
    there are fewer than a thousand.
    """
    sought = pages.select(F.explode(entries_for(F.col("url"), deepest)).alias("sought"))
    share = max(sought.count() // COMMON_PARTS, 1)
    common = sought.groupBy("sought").agg(F.count("*").alias("uses")).where(F.col("uses") > share)
    return stored(common.select("sought", F.ceil(F.col("uses") / share).cast("int").alias("parts")), "common-entries")


def filter_pages(pages: DataFrame, changes: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``fetched_at``, the deciding ``entry`` with its ``category``, and ``blocked``.

    One row per distinct row of ``pages`` (its ``page_id``, ``url`` and ``fetched_at``). Pages that no
    active entry covers, and those without a usable URL or fetch time, have a null entry and are not
    blocked. More of the domain makes an entry more specific, then more folders.
    """
    intervals = entry_intervals(changes)
    deepest = intervals.agg(F.max(F.size(F.split("entry", "/")) - 1)).first()[0] or 0
    captures = pages.select("page_id", "url", "fetched_at").distinct()
    common = F.broadcast(common_entries(pages, deepest))
    parts = F.coalesce("parts", F.lit(1))
    sought = (
        captures.withColumn("sought", F.explode_outer(entries_for(F.col("url"), deepest)))
        .join(common, "sought", "left")
        .withColumn("part", F.pmod(F.xxhash64("page_id", "url", "fetched_at"), parts).cast("int"))
    )
    # Each part of a common entry's pages meets its own copy of the entry's intervals.
    spread = intervals.join(common, F.col("entry") == F.col("sought"), "left").select(
        *intervals.columns, F.explode(F.sequence(F.lit(0), parts - 1)).alias("list_part")
    )
    active = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))
    )
    domain = F.split_part("entry", F.lit("/"), F.lit(1))
    found = F.struct(F.length(domain).alias("domain"), F.length("entry").alias("length"), "entry", "action", "category")
    return (
        sought.join(spread, (F.col("sought") == F.col("entry")) & (F.col("part") == F.col("list_part")) & active, "left")
        .groupBy("page_id", "url", "fetched_at")
        .agg(F.max(F.when(F.col("entry").isNotNull(), found)).alias("by"))
        .select("page_id", "url", "fetched_at", "by.entry", "by.category",
                F.coalesce(F.col("by.action") == "block", F.lit(False)).alias("blocked"))
    )

"""URL filter lists as they stood when a page was fetched, with DataFrame functions only.

A list changes over time. Each dated entry for a domain holds until the next one for the
same domain; a capture is judged by the entry that held on the day it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]+)"


def host_of(url: Column) -> Column:
    """Lower-case host without a final dot; NULL where the URL has none."""
    host = F.regexp_replace(F.regexp_extract(F.lower(url), HOST, 1), r"\.+$", "")
    return F.when(host != "", host)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Entries (domain, dated, verdict, category) with ``until``, the day from which the next one
    for the domain holds (NULL: still valid).

    Verdicts are "block", "allow" (also inside a blocked domain) and "drop" (off the list).
    Entries without a domain or date are void. Of several on one day the strictest verdict
    counts: block, then allow, then drop."""
    rank = F.when(F.col("verdict") == "block", 2).when(F.col("verdict") == "allow", 1).otherwise(0)
    day = (entries.where("domain is not null and dated is not null")
           .select(F.regexp_replace(F.lower(F.trim("domain")), r"^\.+|\.+$", "").alias("domain"),
                   F.to_date("dated").alias("dated"), F.struct(rank.alias("rank"), "verdict", "category").alias("said"))
           .groupBy("domain", "dated").agg(F.max("said").alias("said")))
    return day.select("domain", F.col("dated").alias("since"),
                      F.lead("dated").over(Window.partitionBy("domain").orderBy("dated")).alias("until"),
                      "said.verdict", "said.category")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (with url and fetched_at) and what the list said on the day of the fetch.

    Adds host, blocked, entry (the domain on the list that decided), category and listed_on.
    An entry covers its domain and everything below it; the most specific one that holds
    decides. Captures without a host or a fetch time match nothing and are not blocked;
    rows that repeat keep a row each. Columns of those names in ``captures`` are replaced.

    The as-of join runs over distinct domains and days, so a host with a third of all
    captures takes as many rows as it was fetched on days.
    """
    added = ["host", "blocked", "entry", "category", "listed_on"]
    captures = captures.drop(*added).withColumn("host", host_of(F.col("url"))).withColumn("_day", F.to_date("fetched_at"))
    asked = captures.where("host is not null and _day is not null").select("host", F.col("_day").alias("day")).distinct()
    labels = F.split("host", r"\.")
    above = asked.select("host", "day", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels))))).alias("domain"))

    intervals = validity_intervals(entries)
    # One line for each domain: its intervals at their first day, the days asked for in between.
    line = intervals.select("domain", F.col("since").alias("day"), F.lit(0).alias("asks"),
                            F.struct("since", "until", "verdict", "category").alias("held"))
    line = line.unionByName(above.select("domain", "day").distinct().withColumn("asks", F.lit(1)), allowMissingColumns=True)
    so_far = Window.partitionBy("domain").orderBy("day", "asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    line = line.withColumn("held", F.last("held", ignorenulls=True).over(so_far)).where("asks = 1 and held.verdict in ('block', 'allow')")

    verdicts = (above.join(line.select("domain", "day", "held"), ["domain", "day"])
                .groupBy("host", "day").agg(F.max(F.struct(F.length("domain").alias("n"), "domain", "held")).alias("best")))
    verdicts = verdicts.select(F.col("host").alias("_host"), F.col("day").alias("_asked"), "best")
    return (captures.join(verdicts, (F.col("host") == F.col("_host")) & (F.col("_day") == F.col("_asked")), "left")
            .withColumn("blocked", F.coalesce(F.col("best.held.verdict") == "block", F.lit(False)))
            .withColumn("entry", F.col("best.domain")).withColumn("category", F.col("best.held.category"))
            .withColumn("listed_on", F.col("best.held.since")).drop("_host", "_asked", "_day", "best"))

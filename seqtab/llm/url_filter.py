"""Judges captured pages by the block list that was in force when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def url_host(url: Column) -> Column:
    """The lower-case host of a web address, without user, port and trailing dot; null if there is none."""
    authority = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@\s]+)", 1)
    return F.nullif(F.regexp_replace(authority, r"\.+$", ""), F.lit(""))


def list_intervals(entries: DataFrame) -> DataFrame:
    """Dated entries (host, listed_at, blocked) as intervals: each holds until its host's next one.

    Of entries of one host and time, a blocking one counts. Entries without host or time are left out.
    """
    clean = (entries.where("host is not null and listed_at is not null")
             .groupBy(F.lower("host").alias("rule_host"), "listed_at").agg(F.max(F.coalesce("blocked", F.lit(False))).alias("blocked")))
    following = F.lead("listed_at").over(Window.partitionBy("rule_host").orderBy("listed_at"))
    return clean.select("rule_host", F.col("listed_at").alias("valid_from"), following.alias("valid_to"), "blocked")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Evaluates every capture (capture_id, url, fetched_at) against the entries of that moment.

    An entry covers its host and all hosts below it; the most specific one in force decides.
    Returns one row per distinct capture_id, url and fetched_at: those columns, blocked,
    rule_host and valid_from of the deciding entry. Captures that no entry covers, or without
    a host or fetch time, are not blocked and have a null rule. Other columns are ignored.

    A capture meets its entries in an equality join on the host, so a host with many captures
    can be split over tasks; rows of one capture are then reduced before they are shuffled.
    """
    key = ["capture_id", "url", "fetched_at"]
    labels = F.split(url_host(F.col("url")), r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = captures.select(*key, F.explode_outer(F.when(labels.isNotNull(), hosts)).alias("host"))
    in_force = ((F.col("host") == F.col("rule_host")) & (F.col("fetched_at") >= F.col("valid_from"))
                & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    rule = F.when(F.col("rule_host").isNotNull(), F.struct(F.length("rule_host").alias("depth"), "rule_host", "valid_from", "blocked"))
    return (asked.join(list_intervals(entries), in_force, "left").groupBy(*key).agg(F.max(rule).alias("rule"))
            .select(*key, F.coalesce("rule.blocked", F.lit(False)).alias("blocked"), "rule.rule_host", "rule.valid_from"))

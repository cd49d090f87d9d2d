"""Checking captured URLs against block lists as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def host_of(url: Column) -> Column:
    """Host in lower case, without user, port or final dot; null if the URL has none."""
    authority = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    host = F.regexp_replace(F.lower(F.element_at(F.split(authority, "@"), -1)), r"\.?(:\d*)?$", "")
    return F.nullif(host, F.lit(""))


def list_keys(url: Column) -> Column:
    """Entries that would match a URL: its host, every parent domain, and the URL without query and fragment."""
    labels = F.split(host_of(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda at: F.array_join(F.slice(labels, at, F.size(labels)), "."))
    page = F.regexp_replace(F.regexp_replace(url, r"[?#].*$", ""), r"/$", "")
    return F.array_distinct(F.concat(domains, F.array(page)))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated changes ``entry, listed_at, active`` into ``entry, valid_from, valid_to`` of active periods.

    A change holds until the entry's next one, the last for ever.  Of changes at
    one moment a removal wins.  Changes without an entry or date are ignored.
    """
    changes = (entries.where("entry IS NOT NULL AND listed_at IS NOT NULL").groupBy("entry", "listed_at")
               .agg(F.min(F.coalesce("active", F.lit(True))).alias("active")))
    following = F.lead("listed_at").over(Window.partitionBy("entry").orderBy("listed_at"))
    return (changes.select("entry", F.col("listed_at").alias("valid_from"), following.alias("valid_to"), "active")
            .where("active").drop("active"))


def filter_captures(captures: DataFrame, entries: DataFrame, id_column: str = "page_id") -> DataFrame:
    """Judge every capture by the list entries active at its ``fetched_at``.

    Captures of one host and moment get one answer, so only their distinct keys
    meet the list: a host with a third of all captures sends a row per task and
    key, not one per page.  Returns all rows of ``captures`` with ``blocked`` and
    ``blocked_by`` (the longest matching entry, first in order among equals);
    input columns of those names are replaced.

    A capture with a null URL, no host or a null date matches nothing and isn't
    blocked.  Repeated captures are each judged.
    """
    keep = [c for c in captures.columns if c not in ("blocked", "blocked_by")]
    at = F.col("fetched_at").cast("timestamp")
    keyed = captures.select(*keep).withColumn("_at", at).withColumn("_keys", list_keys(F.col("url")))
    asked = keyed.where("_at IS NOT NULL").select("_at", F.explode("_keys").alias("entry")).distinct()
    intervals = validity_intervals(entries)
    hits = asked.join(intervals, "entry").where("valid_from <= _at AND (valid_to IS NULL OR _at < valid_to)").select("_at", "entry")
    matched = (keyed.where("_at IS NOT NULL").select("_at", "_keys").distinct()
               .withColumn("entry", F.explode("_keys")).join(hits, ["_at", "entry"])
               .groupBy("_at", "_keys").agg(F.min(F.struct(-F.length("entry"), F.col("entry").alias("entry")))["entry"].alias("blocked_by")))
    return (keyed.join(matched, ["_at", "_keys"], "left").withColumn("blocked", F.col("blocked_by").isNotNull())
            .select(*keep, "blocked", "blocked_by"))

"""Filtering web captures by dated domain lists.

List entries come and go. Their dates become validity intervals, and an as-of
join judges every capture by the entries that were active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: A host name has at most this many labels.
MOST_LABELS = 127
FOREVER = "9999-12-31"


def host_of(url: Column) -> Column:
    """The lower-case host name of a URL, without user, port and final dot; NULL if there is none."""
    host = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:\s]*)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def list_intervals(changes: DataFrame) -> DataFrame:
    """When each ``entry`` was on the list: ``since`` (included) to ``until`` (excluded).

    ``changes`` has a row for each time an entry was put on the list (``listed``
    true) or taken off: ``entry``, ``changed_at``, ``listed``. Rows with a NULL
    are ignored. Of several changes at one time, being listed counts.
    """
    known = changes.dropna(subset=["entry", "changed_at", "listed"])
    steps = known.groupBy(F.rtrim(F.lower(F.trim("entry")), F.lit(".")).alias("entry"), "changed_at").agg(
        F.max("listed").alias("listed")
    )
    following = F.lead("changed_at", 1).over(Window.partitionBy("entry").orderBy("changed_at"))
    until = F.coalesce(following, F.lit(FOREVER).cast("timestamp"))
    return steps.withColumn("until", until).filter("listed").select("entry", F.col("changed_at").alias("since"), "until")


def _blocked_times(hosts: DataFrame, intervals: DataFrame) -> DataFrame:
    """Per host, stretches of time that don't overlap, with the number of entries active in each.

    An entry covers its domain and everything below it.
    """
    labels = F.split("host", r"\.")
    above = F.transform(
        F.sequence(F.greatest(F.size(labels) - MOST_LABELS + 1, F.lit(1)), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    covered = hosts.select("host", F.explode(above).alias("entry")).join(intervals, "entry")
    change = F.explode(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("by")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("by"))))
    changes = covered.select("host", change.alias("c")).groupBy("host", F.col("c.at").alias("at")).agg(F.sum("c.by").alias("by"))
    in_time = Window.partitionBy("host").orderBy("at")
    active = changes.select("host", "at", F.sum("by").over(in_time).alias("entries"), F.lead("at").over(in_time).alias("until"))
    return active.filter(F.col("entries") > 0).select(
        F.col("host").alias("blocked_host"), F.col("at").alias("since"), "until", "entries"
    )


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Judges every capture (``url``, ``fetched_at``) by the list as it was when fetched.

    Returns the input row as the struct ``capture``, so that no column name can
    clash, with ``blocked`` and the number of list ``entries`` that covered it.
    Captures without a host name or time are not blocked. Each row meets at
    most one stretch of time, so repeated rows stay as they are.

    Only distinct host names are matched with the list; the captures then need
    one join, in which a host with very many captures can be split.
    """
    keyed = captures.select(
        F.struct(*(captures[c] for c in captures.columns)).alias("capture"), host_of(F.col("url")).alias("host"),
        F.col("fetched_at").cast("timestamp").alias("at_time"),
    )
    times = _blocked_times(keyed.select("host").dropna().distinct(), list_intervals(changes))
    active = (F.col("host") == F.col("blocked_host")) & (F.col("since") <= F.col("at_time")) & (F.col("at_time") < F.col("until"))
    return keyed.join(times, active, "left").select(
        "capture", F.col("entries").isNotNull().alias("blocked"), F.coalesce("entries", F.lit(0)).alias("entries")
    )

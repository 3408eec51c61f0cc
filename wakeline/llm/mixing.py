"""Mixing text sources to target weights by Pareto order sampling.

Every source gets a target size in words. Within a source each document has an
expected number of copies; its whole part is taken for certain, and the rest is
the document's chance of one more copy. Documents are ranked by random odds
divided by these inclusion odds, and the first ones are taken until the source
reaches its target.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wakeline.sources.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Words are summed up in this many steps of rank per source, so that no task sorts much of a source.
RANK_STEPS = 1 << 16


@dataclass(frozen=True)
class Mix:
    """How sources are mixed.

    Sources ordered by name, NULL last, weigh ``weights`` in turn, and together
    take ``share`` of all words. No document is taken more than ``max_copies``
    times. Documents of fewer than ``short_words`` words have half the expected
    copies of the others in their source.
    """

    weights: tuple[float, ...] = (5.0, 2.0, 1.0)
    share: float = 1.5
    max_copies: int = 2
    short_words: int = 50
    seed: int = 17

    def preference(self) -> Column:
        return F.when(F.col("size") < self.short_words, 0.5).otherwise(1.0)

    def certain_copies(self) -> Column:
        return F.floor(self._expected())

    def rank(self) -> Column:
        """Random odds over the inclusion odds of one more copy, mapped from (0, inf) to (0, 1).

        NULL without a chance of one more copy. Documents up to a rank of about
        one half are taken, and around there a stretch of ranks holds no more
        than its own length's share of the documents.
        """
        chance = self._expected() - self.certain_copies()
        odds = (F.col("draw") / (1 - F.col("draw"))) / (chance / (1 - chance))
        return F.when(chance > 0, odds / (1 + odds))

    def _expected(self) -> Column:
        """Expected copies: ``level`` is those of a preferred document, NULL for as many as allowed."""
        most = F.lit(float(self.max_copies))
        return F.least(most, F.coalesce(F.col("level") * self.preference(), most))


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _fill(shares: DataFrame, group: list[str]) -> DataFrame:
    """Adds ``level``, at which the shares of each group together hold ``volume``.

    A share holds ``level * weight``, but no more than its ``cap``; what it
    cannot hold goes to the others by weight. ``level`` is NULL where all
    shares reach their caps.
    """
    by_ratio = Window.partitionBy(*group).orderBy(F.col("cap") / F.col("weight"))
    full = F.coalesce(F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    tried = shares.withColumn("tried", (F.col("volume") - full) / others)
    possible = F.when(F.col("tried") <= F.col("cap") / F.col("weight"), F.col("tried"))
    return tried.withColumn("level", F.max(possible).over(Window.partitionBy(*group)))


def source_targets(sizes: DataFrame, mix: Mix) -> DataFrame:
    """Per source (``key``): its ``source_size`` and its ``target``, both in words.

    The windows without a partition run over one row per source.
    """
    sources = sizes.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*(F.lit(float(w)) for w in mix.weights))
    shares = sources.select(
        "key", "source_size",
        F.element_at(weights, (place % len(mix.weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * float(mix.max_copies)).alias("cap"),
        (F.sum("source_size").over(Window.partitionBy()) * mix.share).alias("volume"),
    )
    held = F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return _fill(shares, []).select("key", "source_size", held.alias("target"))


def _levels(sizes: DataFrame, mix: Mix) -> DataFrame:
    """Adds to each source's target the expected copies of a preferred document (``level``)."""
    kinds = sizes.groupBy("key", mix.preference().alias("preference")).agg(F.sum("size").alias("words"))
    targets = source_targets(sizes, mix)
    shares = kinds.filter(F.col("words") > 0).join(targets, "key").select(
        "key", F.col("target").alias("volume"), (F.col("words") * F.col("preference")).alias("weight"),
        (F.col("words") * float(mix.max_copies)).alias("cap"),
    )
    levels = _fill(shares, ["key"]).groupBy("key").agg(F.first("level").alias("level"))
    return targets.join(levels, "key", "left")


def _last_ranks(sizes: DataFrame, levels: DataFrame, mix: Mix) -> DataFrame:
    """Per source, the ``last_rank`` whose documents get one more copy.

    Words are first summed by steps of rank; only the step in which the source
    reaches its target is then sorted.
    """
    ranked = sizes.join(levels, "key").select(
        "key", "size", "target", (mix.certain_copies() * F.col("size")).alias("certain"), mix.rank().alias("rank")
    ).withColumn("step", F.floor(F.col("rank") * RANK_STEPS))
    steps = ranked.groupBy("key", "step").agg(
        F.sum("certain").alias("certain"), F.sum("size").alias("words"), F.first("target").alias("target")
    )
    in_source = Window.partitionBy("key")
    earlier = in_source.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    reached = steps.withColumn("open", F.col("target") - F.sum("certain").over(in_source)).withColumn(
        "before", F.coalesce(F.sum(F.when(F.col("step").isNotNull(), F.col("words"))).over(earlier), F.lit(0))
    )
    edges = reached.filter(F.col("step").isNotNull() & (F.col("before") < F.col("open"))).groupBy("key").agg(
        F.max(F.struct("step", "before", "open")).alias("edge")
    ).select("key", "edge.*")
    in_order = Window.partitionBy("key").orderBy("rank", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("before") + F.sum("size").over(in_order) - F.col("size") / 2
    last = ranked.select("key", "step", "rank", "size").join(edges, ["key", "step"]).withColumn("middle", middle)
    return last.groupBy("key").agg(
        F.coalesce(F.max(F.when(F.col("middle") < F.col("open"), F.col("rank"))), F.first("step") / RANK_STEPS).alias(
            "last_rank"
        )
    )


def mix_sources(documents: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """How often the mix takes each document.

    Returns the input row as the struct ``document``, so that no column name
    can clash, with ``size`` (its words), its source's ``source_size`` and
    ``target``, and ``copies``. A source's taken words miss its target by about
    half a document at most.

    The random numbers depend only on the seed, ``doc_id`` and the text, so
    reruns agree, and rows that repeat both share their fate. NULL is a source
    like any other; NULL and empty texts have no words, take none of the target
    and are drawn like others.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(mix.seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    keyed = documents.select(
        F.struct(*(documents[c] for c in documents.columns)).alias("document"),
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("key"),
        "source", word_count(F.col("text")).alias("size"), draw.alias("draw"),
    )
    sizes = stored(keyed.select("key", "source", "size", "draw"), "mix-sizes")
    levels = stored(_levels(sizes, mix), "mix-levels")
    plan = stored(levels.join(_last_ranks(sizes, levels, mix), "key", "left"), "mix-plan")
    one_more = F.when(mix.rank() <= F.col("last_rank"), 1).otherwise(0)
    return keyed.join(plan, "key").select(
        "document", "size", "source_size", "target", (mix.certain_copies() + one_more).cast("int").alias("copies")
    )


def take_mix(documents: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The mixed documents themselves: each row as often as the mix takes it, with its columns."""
    taken = mix_sources(documents, mix).select(F.explode(F.expr("array_repeat(0, copies)")), "document")
    return taken.select("document.*")

"""Finding benchmark items inside documents.

A document is looked at through windows as long as a benchmark item. Window and
item are compared by SimHash, through an index of fingerprint blocks that
misses none within the radius, and the pairs found are verified by the exact
similarity of their weighted word shingles. Everything runs as native Spark
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.sources.tables import stored

SPACE = r"[\x20\x09-\x0D]+"
BITS = 64
#: Benchmark shingles are sent to every executor up to this number, and shuffled beyond.
BROADCAST_SHINGLES = 1_000_000


def _with_shingles(texts: DataFrame, length: int) -> DataFrame:
    """Adds ``size``, the words of ``text``, and ``shingles``, a hash for each run of ``length`` lower-cased words."""
    words = F.transform(F.split(F.trim(F.regexp_replace(F.lower("text"), SPACE, " ")), " "), lambda w: F.xxhash64(w))
    hashed = texts.withColumn("words", words).withColumn("size", F.size("words"))
    runs = F.transform(
        F.sequence(F.lit(0), F.col("size") - length), lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(length)))
    )
    none = F.array().cast("array<long>")
    return hashed.withColumn("shingles", F.when(F.col("size") >= length, runs).otherwise(none)).drop("words")


def _simhash(shingles: str) -> Column:
    """Each bit is one if it is set in over half of the shingles, repeats included."""
    return F.expr(f"""aggregate(sequence(0, {BITS - 1}), 0L, (bits, bit) -> bits |
        if(2 * size(filter({shingles}, h -> getbit(h, bit) = 1)) > size({shingles}), shiftleft(1L, bit), 0L))""")


def _blocks(fingerprint: str, radius: int) -> Column:
    """The fingerprint in ``radius + 1`` blocks; two fingerprints within the radius share at least one."""
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*(
        F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        for low, high in zip(edges, edges[1:])
    ))


def _windows(documents: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """Item-sized windows of documents that share a shingle with the item, lined up on that shingle.

    Windows without a common shingle have similarity zero. ``key`` names a
    document by its id and text, so repeated ids and missing ones do no harm.
    """
    marks = stored(items.select("item", "size", F.posexplode("shingles").alias("item_at", "shingle")), "benchmark-shingles")
    if marks.count() <= BROADCAST_SHINGLES:
        marks = F.broadcast(marks)
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    # The outer forms keep Spark from filtering by the array's size first, for which it would build the array again.
    seen = _with_shingles(keyed, length).select("key", F.posexplode_outer("shingles").alias("at", "shingle"))
    starts = seen.join(marks, "shingle").select(
        F.col("key").alias("seen_key"), "item", F.col("size").alias("width"), (F.col("at") - F.col("item_at")).alias("start")
    )
    spots = stored(
        starts.distinct().groupBy("seen_key").agg(F.collect_list(F.struct("item", "width", "start")).alias("spots")),
        "benchmark-spots",
    )
    hit = _with_shingles(keyed.join(spots, F.col("key") == F.col("seen_key")), length)
    cut = F.expr(f"""transform(spots, s -> struct(s.item, s.start, slice(shingles, greatest(s.start, 0) + 1,
        greatest(s.width - {length - 1} + least(s.start, 0), 0)) as window, size(shingles) as n))""")
    return hit.select("doc_id", "key", F.inline_outer(cut)).filter(F.size("window") > 0).drop("n")


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, shingle: int = 5, similarity: float = 0.8, radius: int = 18
) -> DataFrame:
    """Benchmark items that documents contain, whole or nearly.

    Compares the texts of ``documents`` (``doc_id``, ``text``) and ``benchmark``
    (``item_id``, ``text``) by lower-cased words. Similarity is the weighted
    Jaccard similarity of word shingles, each weighing as often as it occurs.
    Pairs this similar differ in about ten of the 64 fingerprint bits, and
    hardly ever in more than ``radius``.

    Returns one row per document and item: ``doc_id``, ``key`` (the document's
    id and text as one hash), ``item_id``, the word at which the best window
    ``start``s, and its ``similarity``. NULL and empty texts, and items of
    fewer than ``shingle`` words, match nothing; repeated rows count once.
    """
    texts = benchmark.select("item_id", "text").distinct().withColumn("item", F.xxhash64("item_id", "text"))
    items = stored(_with_shingles(texts, shingle), "benchmark-items").filter(F.size("shingles") > 0)
    windows = stored(_windows(documents, items, shingle).withColumn("window_print", _simhash("window")), "benchmark-windows")
    prints = items.select("item", "item_id", _simhash("shingles").alias("item_print"))
    index = prints.select("*", F.posexplode(_blocks("item_print", radius)).alias("block", "bits"))
    near = (
        windows.select("*", F.posexplode(_blocks("window_print", radius)).alias("block", "bits"))
        .join(index, ["item", "block", "bits"])
        .filter(F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= radius)
        .dropDuplicates(["key", "item", "start"])
    )
    pair = ["doc_id", "key", "item", "item_id", "start"]
    counts = near.select(*pair, F.size("window").alias("n"), F.explode("window").alias("shingle")).groupBy(
        *pair, "n", "shingle"
    ).agg(F.count(F.lit(1)).alias("in_window"))
    weights = items.select("item", F.size("shingles").alias("m"), F.explode("shingles").alias("shingle")).groupBy(
        "item", "m", "shingle"
    ).agg(F.count(F.lit(1)).alias("in_item"))
    common = counts.join(weights, ["item", "shingle"]).groupBy(*pair, "n", "m").agg(
        F.sum(F.least("in_window", "in_item")).alias("common")
    )
    judged = common.withColumn("similarity", F.col("common") / (F.col("n") + F.col("m") - F.col("common")))
    best = judged.filter(F.col("similarity") >= similarity).groupBy("doc_id", "key", "item_id").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("first"))).alias("best")
    )
    return best.select(
        "doc_id", "key", "item_id", (-F.col("best.first")).alias("start"), F.col("best.similarity").alias("similarity")
    )


def drop_leaks(documents: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """The documents, with all their columns, in which ``find_leaks`` finds no benchmark item."""
    leaks = stored(find_leaks(documents, benchmark, **limits).select(F.col("key").alias("leak")).distinct(), "leaks")
    key = F.xxhash64(documents["doc_id"], documents["text"])
    return documents.join(leaks, key == leaks["leak"], "left_anti")

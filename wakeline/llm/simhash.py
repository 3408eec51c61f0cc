"""Near-duplicate documents by SimHash, found with covering locality-sensitive hashing.

Two fingerprints within ``radius`` differing bits agree on all bits of at least
one mask of a small structured family, so looking only at documents that share
a masked fingerprint misses no pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wakeline.operators.graph import connected_components
from wakeline.sources.tables import stored

BITS = 64
SEED = 42
#: Hashes voted on at a time, which bounds the memory a very long text takes.
VOTES_AT_ONCE = 1 << 15
#: Distinct fingerprints compared within one bucket; larger buckets are split by further masks.
BUCKET_SIZE = 1024


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a UTF-8 text over its lower-cased word shingles, repeats included.

    A text shorter than ``shingle`` words counts as one shingle; a text without
    words, or NULL, has fingerprint zero.
    """
    words = (text or b"").lower().split()
    shifted = (islice(words, i, None) for i in range(min(shingle, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    votes, total = np.zeros(BITS, dtype=np.int64), 0
    while hashes := b"".join([xxhash.xxh64_digest(s, SEED) for s in islice(shingles, VOTES_AT_ONCE)]):
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, BITS)
        votes += bits.sum(axis=0, dtype=np.int64)
        total += len(bits)
    return int(np.packbits(2 * votes > total).view(">i8")[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, of any type, and the 64-bit ``fingerprint`` (as a signed long) of every whole text."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values, pa.int64())], names=["doc_id", "fingerprint"]
            )

    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(per_batch, StructType([texts.schema["doc_id"], StructField("fingerprint", LongType())]))


def covering_masks(radius: int, within: int = (1 << BITS) - 1) -> list[int]:
    """Masks over the bits ``within`` such that any ``radius`` bits are all left out of one mask.

    Every bit position gets a non-zero vector of ``radius + 1`` bits, and every
    such vector ``v`` gives one mask: the positions whose vector has an odd
    number of ones in common with ``v``. Any ``radius`` vectors have a common
    orthogonal ``v``, and its mask leaves out all their positions.
    """
    n_masks = (1 << (radius + 1)) - 1
    positions = [bit for bit in range(BITS) if within >> bit & 1]
    return [
        sum(1 << bit for i, bit in enumerate(positions) if ((1 + i % n_masks) & v).bit_count() % 2)
        for v in range(1, n_masks + 1)
    ]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def close_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links between fingerprints that connect all those within ``radius`` bits of each other.

    ``distinct`` has one ``fingerprint`` a row. Fingerprints are compared only
    within buckets that agree on all bits of a mask. A bucket with more than
    ``BUCKET_SIZE`` members is split by a covering family over the bits its
    mask leaves free, which again misses no pair, until the buckets are small;
    few free bits leave few possible members.
    """
    spark = distinct.sparkSession
    everything = (1 << BITS) - 1
    masks = covering_masks(radius)
    members = distinct.crossJoin(F.broadcast(_mask_table(spark, {0: masks}).select("mask")))
    found = None
    while True:
        members = members.withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = members.groupBy("mask", "shared").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > 1)
        crowded = stored(members.join(sizes, ["mask", "shared"]), "simhash-buckets")
        links = _links_in_buckets(crowded.filter(F.col("size") <= BUCKET_SIZE), radius)
        found = links if found is None else found.unionByName(links)
        large = crowded.filter(F.col("size") > BUCKET_SIZE)
        used = [row["mask"] for row in large.select("mask").distinct().collect()]
        if not used:
            return found
        finer = {
            mask: [mask | more for more in covering_masks(radius, everything & ~(mask % (1 << BITS)))] for mask in used
        }
        members = (
            large.select("fingerprint", F.col("mask").alias("parent"))
            .join(F.broadcast(_mask_table(spark, finer)), "parent")
            .select("fingerprint", "mask")
            .distinct()
        )


def _mask_table(spark, masks_by_parent: dict[int, list[int]]) -> DataFrame:
    """One row per mask: at most ``2 ** (radius + 1) - 1`` for each parent."""
    rows = [
        (parent, _signed(mask % (1 << BITS))) for parent, masks in masks_by_parent.items() for mask in sorted(set(masks))
    ]
    return spark.createDataFrame(rows, "parent long, mask long")


def _links_in_buckets(members: DataFrame, radius: int) -> DataFrame:
    """Links each bucket member to the smallest member it reaches within the bucket."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lower, upper = [], []
            for bucket in batch.column(0):
                values = np.unique(np.array(bucket.as_py(), dtype=np.int64))
                near = np.bitwise_count((values[:, None] ^ values[None, :]).view(np.uint64)) <= radius
                label = np.arange(values.size)
                while (reached := np.where(near, label[None, :], values.size).min(axis=1)).tolist() != label.tolist():
                    label = reached
                linked = label != np.arange(values.size)
                lower.append(values[label[linked]])
                upper.append(values[linked])
            columns = [np.concatenate([*side, np.empty(0, np.int64)]) for side in (lower, upper)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b"])

    buckets = members.groupBy("mask", "shared").agg(F.collect_list("fingerprint").alias("members"))
    return buckets.select("members").mapInArrow(per_batch, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Groups documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest ``doc_id`` reachable, for every row of ``documents``. NULL and
    empty texts have fingerprint zero and are linked like any other. A row
    without ``doc_id`` keeps its NULL, takes part in linking, and never names
    a group; ``component_id`` is NULL where nobody in the group has an id.

    Exact copies share a fingerprint, so only distinct fingerprints are
    compared, however many copies there are.
    """
    return _grouped(documents.select(F.col("doc_id").cast("long"), "text"), shingle, radius)


def _grouped(documents: DataFrame, shingle: int, radius: int) -> DataFrame:
    """``near_duplicates`` for a ``doc_id`` of any type that can be ordered."""
    prints = stored(fingerprints(documents, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(close_links(distinct.select("fingerprint"), radius))
    linked = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    roots = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = linked.join(roots, "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Keeps one row of each near-duplicate group, the one with the smallest ``doc_id``.

    All columns are kept. Rows are told apart by ``doc_id`` and text, so a
    repeated ``doc_id`` doesn't take other texts with it. A row without
    ``doc_id`` stays only if nobody in its group has one, and exact repeats of
    a row stay once.
    """
    key = F.xxhash64(documents["doc_id"], documents["text"])
    number = F.col("doc_id").cast("long")
    name = F.struct(number.isNull().alias("unnamed"), number.alias("doc_id"), key.alias("key"))
    groups = _grouped(documents.select(name.alias("doc_id"), "text"), shingle, radius)
    rows = groups.groupBy(F.col("doc_id.key").alias("copy")).agg(
        F.max(F.col("doc_id") > F.col("component_id")).alias("dropped"), F.count(F.lit(1)).alias("n")
    )
    copies = stored(rows.filter(F.col("dropped") | (F.col("n") > 1)), "near-copies")
    single = documents.join(copies, key == copies["copy"], "left_anti")
    repeated = documents.join(copies.filter(~copies["dropped"]), key == copies["copy"], "left_semi")
    return single.unionByName(repeated.dropDuplicates(["doc_id", "text"]))

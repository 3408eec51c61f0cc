"""Removing lines that many documents share, kept up to date as documents come and go.

An index holds the exact references of long lines by documents, as a log of
additions and removals, and per shard a cuckoo filter of the lines that enough
documents share. Most lines of a text are not in a filter and need no look at
the references; those that are get checked exactly. Taking a document out again
undoes everything it caused.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.sources.tables import path_exists, shared_dir, stored

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHARDS = 64
#: Filters and counted lines are sent to all executors up to this many bytes; beyond, lines are joined with them.
BROADCAST_BYTES = 64 << 20
FILTERS = "shard long, tables array<binary>"
CHANGE = "number long, name string"
SLOTS = 4
FIRST_BUCKETS = 1 << 8
KICKS = 200


class CuckooFilter:
    """A set of 64-bit keys in 16 bits each, with removal.

    May say that it holds a key that it doesn't, about once in ten thousand
    times, but never misses one. When a table is full, one of twice the size is
    opened beside it.
    """

    def __init__(self, tables: list[bytes] | None = None):
        self.tables = [np.frombuffer(t, dtype=np.uint16).reshape(-1, SLOTS).copy() for t in tables or []]

    def to_bytes(self) -> list[bytes]:
        return [table.tobytes() for table in self.tables]

    @staticmethod
    def _places(keys: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each key's mark, never zero, and its two buckets."""
        keys = keys.astype(np.int64).view(np.uint64)
        marks = (keys >> np.uint64(48)).astype(np.int64) | 1
        first = (keys & np.uint64(n_buckets - 1)).astype(np.int64)
        return marks, first, CuckooFilter._other(first, marks, n_buckets)

    @staticmethod
    def _other(bucket, mark, n_buckets: int):
        return bucket ^ (mark * 0x5BD1E995 & (n_buckets - 1))

    def add(self, key: int) -> None:
        if not self.tables:
            self.tables.append(np.zeros((FIRST_BUCKETS, SLOTS), dtype=np.uint16))
        table = self.tables[-1]
        marks, first, second = self._places(np.array([key]), len(table))
        moved, path = int(marks[0]), []
        for bucket in (int(first[0]), int(second[0])):
            if (free := np.flatnonzero(table[bucket] == 0)).size:
                table[bucket, free[0]] = moved
                return
        for kick in range(KICKS):
            slot = kick % SLOTS
            path.append((bucket, slot))
            moved, table[bucket, slot] = int(table[bucket, slot]), moved
            bucket = int(self._other(bucket, moved, len(table)))
            if (free := np.flatnonzero(table[bucket] == 0)).size:
                table[bucket, free[0]] = moved
                return
        for bucket, slot in reversed(path):
            moved, table[bucket, slot] = int(table[bucket, slot]), moved
        self.tables.append(np.zeros((2 * len(table), SLOTS), dtype=np.uint16))
        self.add(key)

    def remove(self, key: int) -> None:
        """Takes out a key that was added."""
        for table in reversed(self.tables):
            marks, first, second = self._places(np.array([key]), len(table))
            for bucket in (int(first[0]), int(second[0])):
                if (held := np.flatnonzero(table[bucket] == marks[0])).size:
                    table[bucket, held[0]] = 0
                    return

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), dtype=bool)
        for table in self.tables:
            marks, first, second = self._places(keys, len(table))
            found |= ((table[first] == marks[:, None]) | (table[second] == marks[:, None])).any(axis=1)
        return found


def _lower_ascii(line: Column) -> Column:
    """A to Z in lower case; ``lower`` does the same, much faster, where all characters are ASCII."""
    return F.when(F.octet_length(line) == F.char_length(line), F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


def _marks(text: Column, min_chars: int) -> Column:
    """Per line, two hashes that together name its key; NULL for keys under ``min_chars`` code points.

    The key is the line without blanks around it, A to Z in lower case.
    """
    def hashes(key: Column) -> Column:
        return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))

    def mark(line: Column) -> Column:
        return F.when(F.char_length(line) >= min_chars, F.transform(F.array(_lower_ascii(line)), hashes)[0])

    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.transform(F.transform(lines, lambda line: F.btrim(line, F.lit(BLANKS))), mark)


class LineIndex:
    """References of long lines by documents, in a folder that all executors share.

    A line counts as shared once ``min_documents`` documents hold it. Every
    change writes its references and the filters after it to folders of its own,
    and is entered in the folder's list of changes last. So a change that broke
    off doesn't count and can be repeated, and an index opened on the same
    folder later goes on where the last one ended.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, min_chars: int = 40, min_documents: int = 5):
        self.spark, self.folder = spark, folder or shared_dir(spark, "line-index")
        self.min_chars, self.min_documents = min_chars, min_documents
        self.changes: list[DataFrame] = []
        self.filters: DataFrame | None = None
        if path_exists(spark, f"{self.folder}/changes"):
            for row in spark.read.schema(CHANGE).parquet(f"{self.folder}/changes").orderBy("number").collect():
                self.changes.append(spark.read.parquet(f"{self.folder}/references-{row['name']}"))
                self.filters = spark.read.schema(FILTERS).parquet(f"{self.folder}/filters-{row['name']}")

    def add(self, documents: DataFrame) -> None:
        """Takes in the lines of ``documents`` (``doc_id``, ``text``), which the index must not hold yet."""
        self._change(documents, 1)

    def remove(self, documents: DataFrame) -> None:
        """Takes out documents that were added, given with the text they had."""
        self._change(documents, -1)

    def _references(self, documents: DataFrame) -> DataFrame:
        marks = F.array_distinct(F.array_compact(_marks(F.col("text"), self.min_chars)))
        return documents.select("doc_id", F.explode_outer(marks).alias("line")).select("doc_id", "line.*").dropna()

    def _change(self, documents: DataFrame, by: int) -> None:
        change = self._references(documents).distinct().withColumn("by", F.lit(by))
        name = uuid.uuid4().hex[:12]
        path = f"{self.folder}/references-{name}"
        change.write.parquet(path)
        change = self.spark.read.schema(change.schema).parquet(path)
        before, after = self.changes, [*self.changes, change]
        touched = change.select("a", "b").distinct()
        now = self._shared(after, touched).select("a", "b", F.lit(1).alias("now"))
        earlier = self._shared(before, touched).select("a", "b", F.lit(1).alias("earlier")) if before else now.limit(0).withColumnRenamed("now", "earlier")
        turned = now.join(earlier, ["a", "b"], "full").filter(F.col("now").isNull() | F.col("earlier").isNull())
        updated = self._updated_filters(turned.select("a", F.col("now").isNotNull().alias("shared")))
        updated.write.parquet(f"{self.folder}/filters-{name}")
        self.spark.createDataFrame([(len(before), name)], CHANGE).coalesce(1).write.mode("append").parquet(f"{self.folder}/changes")
        self.changes, self.filters = after, self.spark.read.schema(FILTERS).parquet(f"{self.folder}/filters-{name}")

    def _shared(self, changes: list[DataFrame], touched: DataFrame | None = None) -> DataFrame:
        """Lines that enough documents hold: the reference count ``documents`` and the ``last_id`` holding it."""
        log = reduce(DataFrame.unionByName, changes)
        if touched is not None and len(changes) > 1:
            log = log.join(touched, ["a", "b"], "left_semi")
        held = log.groupBy("a", "b", "doc_id").agg(F.sum("by").alias("n")).filter(F.col("n") > 0)
        counts = held.groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last_id"))
        return counts.filter(F.col("documents") >= self.min_documents)

    def _updated_filters(self, turned: DataFrame) -> DataFrame:
        def update(changed: pd.DataFrame, current: pd.DataFrame) -> pd.DataFrame:
            held = CuckooFilter(list(current["tables"].iloc[0]) if len(current) else None)
            for key, shared in zip(changed["a"].tolist(), changed["shared"].tolist()):
                held.add(key) if shared else held.remove(key)
            shard = (changed if len(changed) else current)["shard"].iloc[0]
            return pd.DataFrame({"shard": [shard], "tables": [held.to_bytes()]})

        current = self.spark.createDataFrame([], FILTERS) if self.filters is None else self.filters
        changed = turned.withColumn("shard", F.pmod("a", F.lit(SHARDS)))
        return changed.groupBy("shard").cogroup(current.groupBy("shard")).applyInPandas(update, FILTERS)

    def clean(self, documents: DataFrame) -> DataFrame:
        """Removes shared lines from all documents but the one with the largest ``doc_id`` that holds them.

        Returns ``doc_id``, ``n_lines`` before, ``n_dropped`` and the ``text``
        left, its lines joined by line breaks. NULL and empty texts have one
        empty line. Rows that repeat a ``doc_id`` count as one document when
        lines are counted; rows without one keep all their lines and count for
        nothing.
        """
        shared = stored(self._shared(self.changes).select("a", "b", "last_id"), "shared-lines")
        texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
        size = F.aggregate("tables", F.lit(0).cast("long"), lambda total, t: total + F.octet_length(t))
        held = (self.filters.agg(F.sum(size)).first()[0] or 0) if self.filters else 0
        # Three numbers of eight bytes for each shared line, beside the filters.
        if held + 24 * shared.count() <= BROADCAST_BYTES:
            return self._cleaned_in_place(texts, shared)
        return self._cleaned_by_join(texts, shared)

    def _cleaned_in_place(self, texts: DataFrame, shared: DataFrame) -> DataFrame:
        """Sends the filters and counted lines to all tasks, so that no text is shuffled."""
        context = self.spark.sparkContext
        tables = {row["shard"]: list(row["tables"]) for row in self.filters.collect()} if self.filters else {}
        counted = shared.orderBy("a", "b").toPandas()
        sent = context.broadcast((tables, *(counted[name].to_numpy(dtype=np.int64) for name in ("a", "b", "last_id"))))

        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables, a, b, last_id = sent.value
            filters = {shard: CuckooFilter(own) for shard, own in tables.items()}
            # Lines are named by two hashes; equal first ones are so rare that they are looked through one by one.
            exact = dict(zip(zip(a.tolist(), b.tolist()), last_id.tolist()))
            for batch in batches:
                marks = batch.column("marks")
                first, second = (pc.struct_field(marks.values, name) for name in ("a", "b"))
                keys = pc.fill_null(first, 0).to_numpy()
                shard, candidate = keys % SHARDS, np.zeros(len(keys), dtype=bool)
                for s in np.unique(shard).tolist():
                    if s in filters:
                        candidate[shard == s] = filters[s].may_hold(keys[shard == s])
                candidate &= first.is_valid().to_numpy(zero_copy_only=False)
                edges = marks.offsets.to_numpy() - marks.offsets[0].as_py()
                at = np.flatnonzero(candidate)
                row = np.searchsorted(edges, at, side="right") - 1
                ids, dropped = batch.column("doc_id").to_pylist(), {}
                for i, r, *mark in zip(at.tolist(), row.tolist(), keys[at].tolist(), second.take(pa.array(at)).to_pylist()):
                    if ids[r] is not None and ids[r] < exact.get(tuple(mark), ids[r]):
                        dropped.setdefault(r, set()).add(i - int(edges[r]))
                texts = batch.column("text").to_pylist() if dropped else batch.column("text")
                for r, places in dropped.items():
                    texts[r] = "\n".join(line for i, line in enumerate(texts[r].split("\n")) if i not in places)
                n_dropped = np.zeros(batch.num_rows, dtype=np.int64)
                n_dropped[list(dropped)] = [len(places) for places in dropped.values()]
                columns = [batch.column("doc_id"), pa.array(np.diff(edges).astype(np.int64)), pa.array(n_dropped), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_lines", "n_dropped", "text"])

        marked = texts.select("doc_id", "text", _marks(F.col("text"), self.min_chars).alias("marks"))
        return marked.mapInArrow(clean, "doc_id long, n_lines long, n_dropped long, text string")

    def _cleaned_by_join(self, texts: DataFrame, shared: DataFrame) -> DataFrame:
        """Checks all lines exactly, for more shared lines than a task should hold."""
        lines = self._references(texts).join(shared, ["a", "b"])
        dropped = lines.filter(F.col("doc_id") < F.col("last_id")).groupBy(F.col("doc_id").alias("id")).agg(
            F.collect_set(F.struct("a", "b")).alias("dropped")
        )
        joined = texts.join(stored(dropped, "dropped-lines"), F.col("doc_id") == F.col("id"), "left")
        lines = F.split("text", "\n")
        marked = F.arrays_zip(lines.alias("line"), _marks(F.col("text"), self.min_chars).alias("mark"))
        kept = F.transform(
            F.filter(marked, lambda x: ~F.coalesce(F.array_contains("dropped", x["mark"]), F.lit(False))), lambda x: x["line"]
        )
        kept = F.when(F.col("dropped").isNull(), lines).otherwise(kept)
        return joined.select("doc_id", F.size(lines).cast("long").alias("n_lines"), kept.alias("kept")).select(
            "doc_id", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"), F.array_join("kept", "\n").alias("text")
        )

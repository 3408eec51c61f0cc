"""Exact search for the vectors with the highest inner products, block at a time.

Vectors are kept in blocks of neighbouring ids, each with a forward index (its
vectors) and the largest and smallest value of every component. These maxima
bound the score that any vector of a block can reach for a query. Each query
visits blocks from the highest bound down and stops where the bound falls below
its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wakeline.sources.tables import stored

BLOCK = 512
#: Blocks of vectors, and of queries, that meet in one task.
CELL_BLOCKS = 32
#: Whole numbers up to here are exact in floating point.
EXACT = 1 << 53
LARGEST = (1 << 63) - 1


def whole_steps(vector: Column, steps: int) -> Column:
    """Each component in whole steps of ``1 / steps``, rounded down; NULL if one is NULL or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("long")))


def _blocks(vectors: DataFrame) -> DataFrame:
    """Packs ``vec_id`` and ``vector`` into blocks of neighbouring ids, exact repeats once.

    ``first_row`` numbers a block's first row; its other rows follow on.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                rows = part.column(1).to_pylist()
                values = np.zeros((len(rows), max(map(len, rows), default=0)), dtype=np.int64)
                for i, row in enumerate(rows):
                    values[i, : len(row)] = row
                ids = part.column(0).to_numpy()
                first_row = part.column(2)[:1]
                yield pa.RecordBatch.from_pydict(
                    {"first_row": first_row, "ids": [ids.tobytes()], "vectors": [values.tobytes()], "width": [values.shape[1]]}
                )

    in_order = vectors.repartitionByRange("vec_id").dropDuplicates().sortWithinPartitions("vec_id")
    numbered = in_order.select("vec_id", "vector", F.monotonically_increasing_id())
    return stored(numbered.mapInArrow(pack, "first_row long, ids binary, vectors binary, width long"), "vector-blocks")


def _unpack(blocks: pd.DataFrame, width: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Ids and vectors of each block; shorter vectors continue with zeros."""
    ids = [np.frombuffer(b, dtype=np.int64) for b in blocks["ids"]]
    vectors = [
        np.pad(np.frombuffer(b, dtype=np.int64).reshape(len(own), w), ((0, 0), (0, width - w)))
        for own, b, w in zip(ids, blocks["vectors"], blocks["width"])
    ]
    return ids, vectors


def _size(numbers: np.ndarray) -> int:
    return max(int(numbers.max(initial=0)), -int(numbers.min(initial=0)))


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of 64-bit whole numbers; those out of that range become its largest number, or minus that."""
    wrapped = queries @ vectors.T
    turns = np.rint((queries.astype(float) @ vectors.T.astype(float) - wrapped) / 2.0**64)
    return np.where(turns == 0, wrapped, np.where(turns > 0, LARGEST, -LARGEST))


def best_in_blocks(
    query_ids: np.ndarray, queries: np.ndarray, ids: list[np.ndarray], vectors: list[np.ndarray], k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, id and score of the ``k`` best vectors of each query, its own id left out."""
    width = max(queries.shape[1], 1)
    largest = max(_size(v) for v in vectors) * _size(queries)
    kind = np.float64 if largest * width < EXACT else np.int64
    queries, vectors = queries.astype(kind), [v.astype(kind) for v in vectors]
    # Bounds of large numbers would leave the range of whole numbers: they are floating, with room for rounding.
    asked = queries.astype(float)
    high, low = (np.array([side(v, axis=0) for v in vectors], dtype=float) for side in (np.max, np.min))
    bounds = np.maximum(asked, 0) @ high.T + np.minimum(asked, 0) @ low.T
    if kind is np.int64:
        bounds += np.abs(asked) @ np.maximum(np.abs(high), np.abs(low)).T * ((width + 4) / EXACT * 2)
    order = np.argsort(-bounds, axis=1, kind="stable")
    rows = np.arange(len(queries))
    found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, kind))
    kth = np.full(len(queries), -np.inf)
    for step in range(len(vectors)):
        block = order[:, step]
        open_rows = rows[bounds[rows, block] >= kth]
        if not open_rows.size:
            break
        new = [found]
        for b in np.unique(block[open_rows]):
            asking = open_rows[block[open_rows] == b]
            scores = _products(queries[asking], vectors[b]) if kind is np.int64 else queries[asking] @ vectors[b].T
            q, v = np.nonzero((scores >= kth[asking, None]) & (ids[b][None, :] != query_ids[asking, None]))
            new.append((asking[q], ids[b][v], scores[q, v]))
        row, vec_id, score = (np.concatenate(column) for column in zip(*new))
        best_first = np.lexsort((vec_id, -score if kind is np.float64 else ~score, row))
        row, vec_id, score = row[best_first], vec_id[best_first], score[best_first]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        found = row[place < k], vec_id[place < k], score[place < k]
        kth[row[place == k - 1]] = score[place == k - 1]
    return found[0], found[1], found[2].astype(np.int64)


def top_matches(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers. Rows
    with a NULL take no part; shorter vectors continue with zeros. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores rank
    by ``vec_id``. A vector with the query's own id is left out. Exact repeats of a
    row count once; different queries with one id each get their own ``k`` matches.

    Queries meet vectors in a grid of cells of bounded size, one task each, and
    the best of each row of cells are then merged.
    """
    blocks = _blocks(vectors.select(F.col("vec_id").cast("long"), "vector").dropna())
    asked = _blocks(queries.select(F.col("vec_id").cast("long"), "vector").dropna())
    n_columns, n_rows = (-(-table.count() // CELL_BLOCKS) or 1 for table in (blocks, asked))

    def spread(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        place = F.pmod(F.xxhash64("first_row"), F.lit(n_own)).alias(own)
        return table.select("*", place, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame({"query_row": [], "query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        if left.empty or right.empty:
            return out
        width = int(max(left["width"].max(), right["width"].max()))
        (query_ids, asking), (ids, values) = _unpack(left, width), _unpack(right, width)
        query_rows = np.concatenate([first + np.arange(len(own)) for first, own in zip(left["first_row"], query_ids)])
        query_ids = np.concatenate(query_ids)
        row, vec_id, score = best_in_blocks(query_ids, np.concatenate(asking), ids, values, k)
        return pd.DataFrame({"query_row": query_rows[row], "query_id": query_ids[row], "vec_id": vec_id, "score": score})

    cells = spread(asked, "row", n_rows, "column", n_columns).groupBy("row", "column").cogroup(
        spread(blocks, "column", n_columns, "row", n_rows).groupBy("row", "column")
    )
    found = cells.applyInPandas(search, "query_row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.col("score").desc(), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)

"""Finding stretches of text that repeat with a fixed period, by multi-scale minimizers.

A run is a stretch of words that repeats at least ``MIN_REPEATS`` times with its
smallest period and can't be made longer. Inside a run, window minima over word
sequences come back at the distance of the period. So pairs of equal minima, at
one scale per doubling of the period, show where to look, and word-by-word
extension settles the run. Periods too short for this are found by comparing
the text with itself at each of those distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

MIN_REPEATS = 4
MIN_WORDS = 6
#: Periods up to this many words are searched directly; must be a power of two.
DIRECT_PERIODS = 8
#: Texts are searched together up to about this many characters; a longer text alone.
CHARACTERS_AT_ONCE = 4 << 20


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly, so that window minima are random places."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _same_ahead(words: np.ndarray, first: int, second: int) -> int:
    """How many words from ``first`` on equal those from ``second`` on, which lies after it."""
    same, step = 0, 64
    while True:
        there = words[second + same : second + same + step]
        differ = np.flatnonzero(words[first + same : first + same + len(there)] != there)
        if differ.size:
            return same + int(differ[0])
        if len(there) < step:
            return same + len(there)
        same, step = same + step, 2 * step


def _is_run(words: np.ndarray, start: int, length: int, period: int) -> bool:
    """Whether a stretch that repeats with ``period`` is long enough and has no smaller period.

    Over two or more periods, a smaller one could only be a divisor.
    """
    if length < max(MIN_WORDS, MIN_REPEATS * period):
        return False
    once = words[start : start + period]
    return not any(
        period % divisor == 0 and np.array_equal(once, words[start + divisor : start + divisor + period])
        for divisor in range(1, period // 2 + 1)
    )


def _short_runs(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs with periods up to ``DIRECT_PERIODS``."""
    for period in range(1, DIRECT_PERIODS + 1):
        same = np.flatnonzero(words[period:] == words[:-period])
        firsts = np.flatnonzero(np.diff(same, prepend=-2) != 1)
        lengths = np.diff(firsts, append=len(same)) + period
        long = lengths >= max(MIN_WORDS, MIN_REPEATS * period)
        for start, length in zip(same[firsts[long]].tolist(), lengths[long].tolist()):
            if _is_run(words, start, length, period):
                yield start, length, period


def _minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash in every ``window`` neighbours, the leftmost of equal ones; a power of two plus one."""
    place_bits = np.uint64(len(hashes).bit_length())
    packed = (hashes >> place_bits << place_bits) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        packed = np.minimum(packed[:-step], packed[step:])
        covered += step
    places = (packed & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    return places[np.diff(places, prepend=-1) != 0]


def _long_runs(words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs with periods over ``DIRECT_PERIODS``; texts come longest first, text ``i`` before ``ends[i]``.

    At the scale of ``size`` words, periods over half of it and up to it are
    found: so many words in sequence don't come back sooner than after a period,
    and a run holds the window around a minimum at least twice.
    """
    sizes = np.diff(ends, prepend=0)
    hashes, size = _mixed(words.astype(np.uint64) + np.uint64(1)), 1
    backwards = words[::-1]
    while True:
        long_enough = int(np.count_nonzero(sizes > MIN_REPEATS * (size + 1)))
        if size >= DIRECT_PERIODS and not long_enough:
            return
        if size >= DIRECT_PERIODS:
            hashes = hashes[: ends[long_enough - 1]]
        hashes = _mixed(hashes[:-size] * np.uint64(0x9E3779B97F4A7C15) + hashes[size:]) if len(hashes) > size else hashes[:0]
        size *= 2
        if size <= DIRECT_PERIODS:
            continue
        if len(hashes) <= size:
            return
        places = _minimizers(hashes, size // 2 + 1)
        order = np.argsort(hashes[places], kind="stable")
        places, values = places[order], hashes[places[order]]
        apart = np.diff(places)
        seeds = np.flatnonzero((values[1:] == values[:-1]) & (apart > size // 2) & (apart <= size))
        searched: dict[int, int] = {}
        for place, period in sorted(zip(places[seeds].tolist(), apart[seeds].tolist())):
            if place < searched.get(period, 0):
                continue
            ahead = _same_ahead(words, place, place + period)
            searched[period] = place + ahead
            behind = _same_ahead(backwards, len(words) - place - period, len(words) - place)
            if _is_run(words, place - behind, behind + period + ahead, period):
                yield place - behind, behind + period + ahead, period


def runs_in(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs in texts laid end to end, longest first, as rows of text, start in the text, length and period.

    ``words`` holds a number for every word and ``sizes`` each text's words.
    """
    # A number of its own after each text keeps any run from crossing it.
    ends = np.cumsum(sizes + 1)
    parted = np.insert(words.astype(np.int64), np.cumsum(sizes), -1 - np.arange(len(sizes)))
    found = np.array([*_short_runs(parted), *_long_runs(parted, ends)], dtype=np.int64).reshape(-1, 3)
    text = np.searchsorted(ends, found[:, 0], side="right")
    start = found[:, 0] - (ends - sizes - 1)[text]
    runs = np.column_stack([text, start, found[:, 1], found[:, 2]])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _words(texts: pa.Array) -> pa.ListArray:
    """Each text's words: all but ASCII white space."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    real = pc.greater(pc.binary_length(parts.values), 0).to_numpy(zero_copy_only=False)
    return _kept_words(parts, real)


def _kept_words(words: pa.ListArray, kept: np.ndarray) -> pa.ListArray:
    before = np.concatenate([[0], np.cumsum(kept)]).astype(np.int32)
    return pa.ListArray.from_arrays(before[words.offsets.to_numpy()], words.values.filter(pa.array(kept)))


def _collapsed(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    words = _words(texts)
    sizes = np.diff(words.offsets.to_numpy())
    order = np.argsort(-sizes, kind="stable")
    words, sizes = words.take(pa.array(order)), sizes[order]
    runs = runs_in(words.values.dictionary_encode().indices.to_numpy(), sizes)
    starts = np.cumsum(sizes) - sizes
    first, last = starts[runs[:, 0]] + runs[:, 1] + runs[:, 3], starts[runs[:, 0]] + runs[:, 1] + runs[:, 2]
    n_words = len(words.values)
    open_runs = np.cumsum(np.bincount(first, minlength=n_words + 1) - np.bincount(last, minlength=n_words + 1))
    left = _kept_words(words, open_runs[:n_words] == 0)
    each = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], names=["start", "length", "period"])
    per_text = np.searchsorted(runs[:, 0], np.arange(len(sizes) + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(order)), pa.ListArray.from_arrays(per_text, each), pc.binary_join(left, " ")],
        names=["doc_id", "runs", "text"],
    )


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Finds every run of whole texts and keeps only its first period.

    Takes ``doc_id`` (of any type) and ``text``; other columns play no part. A
    run is a stretch of words, parted by ASCII white space, with smallest
    period q that is at least 4 q and 6 words long and that no neighbouring
    word extends. Returns one row per input row: ``doc_id``; ``runs``, each with
    ``start`` (words before it), ``length`` and ``period``, by start, then
    period; and ``text``, the words left, joined by single spaces. A word goes
    if any run holds it after that run's first period. NULL and empty texts
    have no runs and leave an empty text.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()) // CHARACTERS_AT_ONCE
            edges = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), batch.num_rows]
            for low, high in zip(edges, edges[1:]):
                if high > low:
                    yield _collapsed(batch.column(0)[low:high], batch.column(1)[low:high])

    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    found = "array<struct<start: long, length: long, period: long>>"
    runs = documents.sparkSession.createDataFrame([], f"runs {found}").schema["runs"]
    return texts.mapInArrow(per_batch, StructType([texts.schema["doc_id"], runs, StructField("text", StringType())]))


def describe_runs(documents: DataFrame) -> DataFrame:
    """Per document the number of its runs, the one repeating most often, and digests of all runs and the text left.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (length in
    thousandths of the period, rounded down) are NULL without a run. Ties go to
    the smallest start, then period.
    """
    found = collapse_runs(documents)
    most = F.aggregate(
        "runs", F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"]))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )

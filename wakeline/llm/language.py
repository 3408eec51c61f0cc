"""Language identification by segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word in a language sums over all ways to cut the word into
pieces, which a forward algorithm adds up; words are taken as independent.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNKNOWN = "und"
#: Runs of letters, with a few digits such as the superscript two among them.
LETTERS = re.compile(r"[^\W\d_]+")
#: Longer runs of letters are learned in stretches of this length, and scored one at a time.
LONGEST_WORD = 40
#: Places of a long word whose pieces are looked up together.
PLACES_AT_ONCE = 1 << 14
#: Words whose scores a worker remembers.
REMEMBERED_WORDS = 400_000
#: Share of a language's probability that is spread evenly over the vocabulary.
SMOOTHING = 0.01


def vocabulary(path: str | None = None) -> list[str]:
    """Lower-case pieces of a public SentencePiece model; a leading ``▁`` marks a word's start.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size()) if not model.is_control(i)}
    return sorted(p for p in pieces if p.lstrip("▁").isalpha() or p == "▁")


def _characters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, one word a row."""
    return np.array(words).view(np.uint32).reshape(len(words), -1).astype(np.uint64)


def words_of(text: str) -> list[str]:
    return LETTERS.findall(text.lower())


def letters_of(word: str) -> list[str]:
    """The word itself, or its parts between the digits in it."""
    return [word] if word.isalpha() else "".join(c if c.isalpha() else " " for c in word).split()


def stretches_of(word: str) -> list[str]:
    return [part[i : i + LONGEST_WORD] for part in letters_of(word) for i in range(0, len(part), LONGEST_WORD)]


class Segmenter:
    """All segmentations of words into vocabulary pieces, many words at a time."""

    def __init__(self, pieces: list[str]):
        #: Row 0 of a probability table belongs to strings outside the vocabulary, row 1 to unknown characters.
        self.size = len(pieces) + 2
        self.longest = max(map(len, pieces), default=1)
        hashes = np.array([self._hashes(_characters([piece]))[-1][0] for piece in pieces], dtype=np.uint64)
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64(0))
        self.rows = np.append(order + 2, 0)

    @staticmethod
    def _hashes(characters: np.ndarray) -> list[np.ndarray]:
        """Polynomial hashes of the first 1, 2, ... characters of each row."""
        sums, out = np.zeros(len(characters), dtype=np.uint64), []
        for column in characters.T:
            sums = sums * np.uint64(0x9E3779B97F4A7C15) + column + np.uint64(1)
            out.append(sums)
        return out

    def groups(self, words: Iterable[str]) -> Iterator[tuple[list[str], dict[tuple[int, int], np.ndarray]]]:
        """Words of one length with the table rows of their substrings, by start and end."""
        for length, group in groupby(sorted(words, key=len), key=len):
            same = list(group)
            characters = _characters(["▁" + word for word in same])
            rows = {}
            for start in range(length + 1):
                for size, sums in enumerate(self._hashes(characters[:, start : start + self.longest]), start=1):
                    at = np.searchsorted(self.hashes[:-1], sums)
                    found = np.where(self.hashes[at] == sums, self.rows[at], 1 if size == 1 else 0)
                    if found.any():
                        rows[start, start + size] = found
            yield same, rows

    def forward(self, table: np.ndarray, rows: dict, n_words: int, length: int) -> np.ndarray:
        """Summed probability of all segmentations of the first ``i`` characters, at ``[i]``."""
        sums = np.zeros((length + 1, n_words, table.shape[1]))
        sums[0] = 1
        for (start, end), found in rows.items():
            sums[end] += sums[start] * table[found]
        return sums

    def log_probabilities(self, words: list[str], table: np.ndarray) -> dict[str, np.ndarray]:
        """Natural logarithm of each word's probability, one value per column of ``table``."""
        out = {word: self._of_long_word(word, table) for word in words if len(word) > LONGEST_WORD}
        for same, rows in self.groups(word for word in words if len(word) <= LONGEST_WORD):
            total = self.forward(table, rows, len(same), len(same[0]) + 1)[-1]
            out.update(zip(same, np.log(total)))
        return out

    def _of_long_word(self, word: str, table: np.ndarray) -> np.ndarray:
        """The same for one word of any length, whose probability may be too small for a number.

        Keeps the sums at the last ``longest`` places only, scaled to the newest.
        """
        characters = _characters(["▁" + word])[0]
        recent, total = np.zeros((self.longest, table.shape[1])), np.zeros(table.shape[1])
        recent[-1] = 1
        for low in range(0, len(characters), PLACES_AT_ONCE):
            # Row i holds the pieces that end at place low + i + 1, longest first, after padding for the word's start.
            padding = max(0, self.longest - 1 - low)
            part = characters[max(0, low - self.longest + 1) : low + PLACES_AT_ONCE]
            part = np.concatenate([np.zeros(padding, dtype=np.uint64), part])
            windows = np.lib.stride_tricks.sliding_window_view(part, self.longest)
            rows = np.column_stack([self._rows(windows[:, start:]) for start in range(self.longest)])
            for found in rows:
                now = (recent * table[found]).sum(axis=0)
                total += np.log(now)
                recent = np.concatenate([recent[1:] / now, np.ones((1, len(now)))])
        return total

    def _rows(self, pieces: np.ndarray) -> np.ndarray:
        """Table rows of strings of one length, one string a row."""
        sums = self._hashes(pieces)[-1]
        at = np.searchsorted(self.hashes[:-1], sums)
        return np.where(self.hashes[at] == sums, self.rows[at], 1 if pieces.shape[1] == 1 else 0)

    def fit(self, words: list[str], counts: np.ndarray, rounds: int) -> np.ndarray:
        """Piece probabilities that make the counted words likely, by expectation-maximisation."""
        weight = dict(zip(words, counts))
        grouped = list(self.groups(words))
        table = np.full((self.size, 1), 1 / self.size)
        table[0] = 0
        for _ in range(rounds):
            expected = np.zeros(self.size)
            for same, rows in grouped:
                length = len(same[0]) + 1
                ahead = self.forward(table, rows, len(same), length)
                back = np.zeros_like(ahead)
                back[length] = 1
                share = np.array([weight[w] for w in same])[:, None] / ahead[length]
                for (start, end), found in sorted(rows.items(), reverse=True):
                    through = table[found] * back[end]
                    back[start] += through
                    expected += np.bincount(found, (ahead[start] * through * share)[:, 0], self.size)
            expected[0] = 0
            table[:, 0] = (1 - SMOOTHING) * expected / expected.sum() + SMOOTHING / self.size
            table[0] = 0
        return table[:, 0]


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities: one row per piece of the vocabulary, one column per language."""

    languages: list[str]
    pieces: list[str]
    table: np.ndarray


def train(
    labelled: DataFrame, pieces: list[str], documents_per_language: int = 300, rounds: int = 3, seed: int = 11
) -> LanguageModel:
    """Learns a model from the columns ``text`` and ``lang``.

    Uses about ``documents_per_language`` documents of each language, drawn by
    a hash of their text, or all if there are fewer. Rows with NULL ``lang`` or
    ``text`` teach nothing. Each language is fitted in a task of its own, from
    the counts of its words.
    """
    usable = labelled.select("text", "lang").filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # One number per language, as the model has a column for each; so no text is shuffled to be drawn.
    totals = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    n = F.create_map(*(F.lit(value) for pair in totals.items() for value in pair))[F.col("lang")] if totals else F.lit(0)
    draw = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 30)) / float(1 << 30)
    sample = usable.filter(draw * n < documents_per_language)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = batch["text"].map(lambda text: [s for w in words_of(text) for s in stretches_of(w)])
            yield pd.DataFrame({"lang": batch["lang"], "word": words}).explode("word").dropna()

    counts = sample.select("text", "lang").mapInPandas(split, "lang string, word string").groupBy("lang", "word").count()

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        column = Segmenter(pieces).fit(group["word"].tolist(), group["count"].to_numpy(), rounds)
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "column": [column]})

    columns = counts.groupBy("lang").applyInPandas(fit, "lang string, column array<double>").orderBy("lang").collect()
    table = np.array([row["column"] for row in columns]).reshape(len(columns), len(pieces) + 2).T
    return LanguageModel([row["lang"] for row in columns], pieces, table)


class _WordScores(dict):
    """Row of each known word in ``values``; row 0 is for words without letters."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.segmenter = Segmenter(model.pieces)
        self.values = np.zeros((1, len(model.languages)))

    def learn(self, words: set[str]) -> None:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self.values = self.values[:1]
        new = [w for w in words if w not in self]
        lettered = {w: parts for w in new if (parts := letters_of(w))}
        scores = self.segmenter.log_probabilities(list({s for parts in lettered.values() for s in parts}), self.model.table)
        self.update(dict.fromkeys(new, 0))
        self.update(zip(lettered, range(len(self.values), len(self.values) + len(lettered))))
        added = [sum(scores[s] for s in parts) for parts in lettered.values()]
        self.values = np.concatenate([self.values, np.array(added).reshape(-1, self.values.shape[1])])


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to every row, judged from its whole text alone.

    Returns the input row as the struct ``document``, so that no column name can
    clash. ``score`` is the predicted language's probability among the model's,
    all equally likely beforehand. A NULL text, or one without letters, is
    ``und`` with score 0, and so is every text if the model knows no language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    known: list[_WordScores] = []

    def judge(texts: list[str | None]) -> Iterator[tuple[str, float]]:
        if not shared.value.languages:
            yield from [(UNKNOWN, 0.0)] * len(texts)
            return
        if not known:
            known.append(_WordScores(shared.value))
        scores, languages = known[0], shared.value.languages
        words = [words_of(text or "") for text in texts]
        scores.learn(set().union(*words))
        for found in words:
            rows = np.fromiter(map(scores.__getitem__, found), dtype=np.int64, count=len(found))
            if not rows.any():
                yield UNKNOWN, 0.0
                continue
            total = scores.values[rows].sum(axis=0)
            best = int(total.argmax())
            yield languages[best], float(1 / np.exp(total - total[best]).sum())

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).field(text_at)
            judged = [pair for i in range(0, len(texts), 512) for pair in judge(texts[i : i + 512].to_pylist())]
            languages, scores = pa.array([j[0] for j in judged], pa.string()), pa.array([j[1] for j in judged], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), languages, scores], names=["document", "lang_pred", "score"])

    text_at = [c.lower() for c in documents.columns].index("text")
    rows = documents.select(F.struct(*(documents[c] for c in documents.columns)).alias("document"))
    schema = StructType([rows.schema["document"], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rows.mapInArrow(per_batch, schema)


def held_out(doc_id: Column) -> Column:
    """One document in five, by its id, is kept from training to measure accuracy."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0

"""Finding passwords, keys and tokens in texts.

Values in fixed forms are found by their pattern. Where a text names a
credential in free form ("the password is ..."), the value is judged by how many
guesses it would take: the cheapest way to build it from common words, dates,
repeats, keyboard walks and characters tried one by one. Ordinary words and
placeholders are quickly guessed, so they are left alone.
"""

from __future__ import annotations

import base64
import math
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "guess")
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{32,}")
MIN_ASSIGNED = 8

#: A credential named in any form, with its value up to the closing quote or the next white space.
NAMED = re.compile(
    r"""(?<![a-z])(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|(?:api|access|private)[ _-]?key|credentials?|login|auth|bearer)
        ["']?(?:[ \t]*(?:[:=]>?)[ \t]*|[ \t]+(?:is|was)[ \t]+)(?:"([^"\n]+)|'([^'\n]+)|([^\s"']+))""",
    re.ASCII | re.IGNORECASE | re.VERBOSE,
)
#: A password inside a web address.
IN_ADDRESS = re.compile(r"://[^\s:@/]+:([^\s@/]+)@")
#: One of these stands in every text that ``ASSIGNED`` or ``NAMED`` can match.
NAMES = ("pass", "pwd", "secret", "token", "key", "credential", "login", "auth", "bearer")

#: No piece of a value is longer than this.
LONGEST_PIECE = 32
DATE = re.compile(
    r"(?:19|20)\d\d(?:([-./]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])([-./]?)(?:0[1-9]|1[0-2])\2(?:(?:19|20)?\d\d)"
)
YEARS = 200
ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
#: Characters that often stand for a letter.
STAND_INS = str.maketrans("@4831!05$7", "aabeiiosst")
#: Neighbours a key has on average.
TURNS = 4


def _neighbours() -> set[str]:
    """Pairs of keys that touch, in both orders; each row is shifted by half a key."""
    pairs = {a + b for row in ROWS for a, b in zip(row, row[1:])}
    for upper, lower in zip(ROWS, ROWS[1:]):
        pairs |= {a + b for a, b in zip(upper, lower)} | {a + b for a, b in zip(upper[1:], lower)}
    return pairs | {pair[::-1] for pair in pairs}


def word_ranks(path: str | None = None) -> dict[str, int]:
    """Lower-case words of three or more letters with their rank, commonest first.

    They are the whole words of a public byte-pair vocabulary, which holds pieces
    by frequency. ``path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder
    ``TOKENIZER_DIR``.
    """
    ranks: dict[str, int] = {}
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        for line in file:
            piece = base64.b64decode(line.split()[0]).decode("utf-8", "replace")
            word = piece[1:].lower()
            if piece[0] == " " and len(word) > 2 and word.isalpha():
                ranks.setdefault(word, len(ranks) + 1)
    return ranks


class GuessCost:
    """Guesses needed for a value, as a power of ten."""

    def __init__(self, ranks: dict[str, int]):
        self.ranks, self.neighbours = ranks, _neighbours()

    @staticmethod
    def _alone(character: str) -> float:
        """Trying one character after another of its kind."""
        return math.log10(10 if character.isdigit() else 26 if character.islower() else 52 if character.isalpha() else 95)

    def _pieces(self, value: str, plain: str, at: int) -> Iterator[tuple[int, float]]:
        """Length and cost of every piece that can start at ``at``; ``plain`` is the value in lower case."""
        yield 1, self._alone(value[at])
        if date := DATE.match(value, at):
            yield date.end() - at, math.log10(YEARS * (1 if date.end() - at == 4 else 365))
        end, turns = at + 1, 0
        while end < len(plain) and end - at < LONGEST_PIECE and plain[end - 1 : end + 1] in self.neighbours:
            turns += end - at > 1 and ord(plain[end]) - ord(plain[end - 1]) != ord(plain[end - 1]) - ord(plain[end - 2])
            end += 1
            if end - at > 2:
                yield end - at, math.log10(sum(map(len, ROWS)) * TURNS * (end - at)) + turns * math.log10(TURNS) / 2
        letters = plain[at : at + LONGEST_PIECE].translate(STAND_INS)
        for size in range(3, len(letters) + 1):
            if rank := self.ranks.get(letters[:size]):
                written = value[at : at + size]
                swapped = sum(a != b for a, b in zip(plain[at : at + size], letters))
                capitals = 0 if written.islower() else 1 if written.istitle() or written.isupper() else size / 2
                yield size, math.log10(rank + 1) + (swapped + capitals) * math.log10(2)
        for unit in range(1, min(at, LONGEST_PIECE // 2) + 1):
            size = 0
            while size + unit <= LONGEST_PIECE and value[at + size : at + size + unit] == value[at - unit : at]:
                size += unit
                yield size, math.log10(size // unit + 1)

    def exceeds(self, value: str, limit: float) -> bool:
        """Whether the cheapest way to build ``value`` takes more than ``10 ** limit`` guesses.

        Every way ends a piece at one of any ``LONGEST_PIECE`` neighbouring
        places, so the search ends as soon as all of them cost more.
        """
        plain = value.lower() if value.isascii() else "".join(c.lower() if c.isascii() else c for c in value)
        costs = [0.0] + [math.inf] * len(value)
        for at in range(len(value)):
            if costs[at] <= limit:
                for size, cost in self._pieces(value, plain, at):
                    costs[at + size] = min(costs[at + size], costs[at] + cost)
            elif min(costs[at : at + LONGEST_PIECE + 1]) > limit:
                return True
        return costs[-1] > limit


def spans_in(text: str, guesses: GuessCost, limit: float) -> list[tuple[str, int, int]]:
    """All secrets of a text as kind, start and end (exclusive) in code points, by start, then kind."""
    spans = [("hex", *match.span()) for match in HEXADECIMAL.finditer(text)]
    if "AKIA" in text:
        spans += [("access", *match.span()) for match in ACCESS_KEY.finditer(text)]
    values = [match.span(1) for match in IN_ADDRESS.finditer(text)] if "://" in text else []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        spans += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= MIN_ASSIGNED]
        values += [match.span(match.lastindex) for match in NAMED.finditer(text)]
    for start, end in values:
        end = start + len(text[start:end].rstrip(".,;:!?)"))
        if not any(low < end and start < high for _, low, high in spans) and guesses.exceeds(text[start:end], limit):
            spans.append(("guess", start, end))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def find_secrets(documents: DataFrame, ranks: dict[str, int], limit: float = 8.0) -> DataFrame:
    """The secrets in every whole text: ``doc_id`` and ``secrets``, each with ``kind``, ``start`` and ``end``.

    ``start`` and ``end`` (exclusive) count code points. Kinds are ``assign``, a
    name such as ``token`` with an assigned value of 8 or more characters (the
    span holds both); ``access``, a cloud access key; ``hex``, 32 or more
    hexadecimal digits; and ``guess``, the value of a credential named in free
    form or inside a web address that takes over ``10 ** limit`` guesses and
    isn't part of another span. ``ranks`` are the words tried first.

    NULL and empty texts hold none. Only ``doc_id``, of any type, and ``text``
    are read; repeated rows stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        guesses = GuessCost(shared.value)
        for batch in batches:
            found = [
                [{"kind": kind, "start": start, "end": end} for kind, start, end in spans_in(text.as_py() or "", guesses, limit)]
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind_of_spans)], names=["doc_id", "secrets"])

    kind_of_spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    spans = documents.sparkSession.createDataFrame([], "secrets array<struct<kind: string, start: long, end: long>>").schema
    return texts.mapInArrow(per_batch, StructType([texts.schema["doc_id"], StructField("secrets", spans["secrets"].dataType)]))

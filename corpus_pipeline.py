"""From raw documents to token files: identify languages, drop near copies and benchmark leaks, mix, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage
before it kept of the documents in ``sf_dir``, and returns a table that is
written and read again before the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import decontamination, language, mixing, simhash, token_files
from wakeline.llm.queries import END_ID
from wakeline.sources.tables import read_table, stored


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sets ``lang`` to the language found in the text; documents without any language go.

    If no document has a ``lang`` to learn from, those with letters stay as they are.
    """
    model = language.train(docs, language.vocabulary())
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    judged = language.identify(docs, model)
    kept = judged.filter(F.col("lang_pred") != language.UNKNOWN)
    return kept.select(*(F.col("lang_pred").alias(c) if c == "lang" else F.col(f"document.`{c}`") for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each document as often as its source's target weight asks for."""
    return mixing.take_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token files and returns where each document lies in them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_files.tokenize(docs, tokenizer, END_ID)


STAGES = [
    ("identify_languages", identify_languages),
    ("drop_near_copies", drop_near_copies),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("mix_sources", mix_sources),
    ("write_tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the folder's ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs

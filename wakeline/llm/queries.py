"""Corpus jobs over a folder of Parquet tables: each takes a session and the folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import decontamination, language, lines, mixing, pseudonyms, secret_scan, simhash, token_files, vector_search
from wakeline.sources.tables import read_table

#: Chooses the pseudonyms. Whoever knows it can undo them, so without a key of your own each process draws one.
PSEUDONYM_KEY = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(16)
#: Ends every document in the token files.
END_ID = 2


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def unsigned_hex(fingerprint: str) -> Column:
    """A 64-bit fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the default mix takes of every document."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", unsigned_hex("fingerprint").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that learns from four fifths of them."""
    documents = read_table(spark, data_dir, "documents")
    model = language.train(documents.filter(~language.held_out(F.col("doc_id"))), language.vocabulary())
    judged = language.identify(documents.select("doc_id", "text"), model).select("document.doc_id", "lang_pred", "score")
    return judged.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and where it starts."""
    leaks = decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", "item_id", "start", "similarity")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document lies in the token files written from all of them."""
    return token_files.tokenize(read_table(spark, data_dir, "documents"), _tokenizer(), END_ID)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches, by inner product in steps of 1/64, of every embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", vector_search.whole_steps(F.col("embedding"), 64).alias("vector"))
    return vector_search.top_matches(vectors, vectors.filter(F.col("vec_id") % 20 == 0), 20)


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once lines shared by many documents are removed."""
    documents = read_table(spark, data_dir, "documents")
    index = lines.LineIndex(spark)
    index.add(documents)
    return index.clean(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(documents, PSEUDONYM_KEY)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each fixed form every document holds, and where all of its secrets lie.

    ``spans`` lists ``kind:start:end`` in code points; ``base_sha256`` digests the
    same list without the values found by their guess cost.
    """
    documents = read_table(spark, data_dir, "documents")
    found = secret_scan.find_secrets(documents, secret_scan.word_ranks())

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.format_string("%s:%d:%d", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(fixed), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )

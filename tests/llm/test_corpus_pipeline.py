"""Stages of the corpus pipeline on small made-up documents."""

import random

import corpus_pipeline


def test_documents_without_any_label_stay(spark):
    rows = [(1, "some words", None), (2, "12 34", None), (3, None, None), (4, "слова", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_languages(spark, docs, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in kept] == [rows[0], rows[3]]


def test_whole_pipeline_drops_copies_and_leaks(spark, tmp_path):
    """Made-up documents: some plain, one twice, one holding a benchmark item, one without letters."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(900)]
    plain = [" ".join(rng.choices(words, k=60)) for _ in range(12)]
    item = " ".join(rng.choices(words, k=30))
    texts = [*plain, plain[0], f"{plain[1][:50]} {item} {plain[2][:50]}", "12 34"]
    rows = [(i, text, "en", "web", len(text)) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    written = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row["doc_id"] for row in written} == set(range(12))
    assert all(row["n_tokens"] > 60 for row in written)

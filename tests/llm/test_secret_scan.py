"""Secrets in fixed forms, and values judged by their guess cost. All secrets here are made up for the tests."""

import re

from wakeline.llm.secret_scan import GuessCost, find_secrets, spans_in, word_ranks

GUESSES = GuessCost(word_ranks())
HEX = "0123456789abcdef" * 2


def found(text, limit=8.0):
    return [(kind, text[start:end]) for kind, start, end in spans_in(text, GUESSES, limit)]


def test_fixed_forms():
    assert found(f'x Token = "{HEX}" y') == [("assign", f'Token = "{HEX}'), ("hex", HEX)]
    assert found("é API_key:Abc+/=_.- z") == [("assign", "API_key:Abc+/=_.-")]
    assert found("id AKIAABCDEFGHIJKL, AKIASHORT") == [("access", "AKIAABCDEFGHIJKL")]
    assert found(f"{HEX[:31]} {HEX.upper()}") == []
    # The first name takes the second as its value, which is too short, so nothing is left to assign.
    assert found("password=token:abcdefgh", limit=99) == []


def test_free_forms_by_guess_cost():
    assert found("the password is g7#pLw9!zQ.") == [("guess", "g7#pLw9!zQ")]
    assert found("postgres://app:vT9$kq2Wm1@db.example.com/x") == [("guess", "vT9$kq2Wm1")]
    for harmless in ("the password is required", "secret is 14.02.1987", "pwd: qwertyuiop", "login: xxxxxxxxxxxxxxxx", "compass: g7#pLw9!zQ"):
        assert found(harmless) == []


def test_cheapest_way_counts():
    costs = {
        value: next(limit for limit in range(60) if not GUESSES.exceeds(value, limit))
        for value in ("password", "p@ssword", "Password", "passwordpassword", "kqxvzjwy", "19870214", "a" * 500, "qazwsx" * 40)
    }
    assert costs["password"] <= costs["Password"] <= costs["password"] + 1 and costs["p@ssword"] <= costs["password"] + 1
    assert costs["passwordpassword"] <= costs["password"] + 1
    assert costs["kqxvzjwy"] >= 11 and costs["19870214"] <= 5
    assert costs["a" * 500] < 12 and costs["qazwsx" * 40] < 30
    assert GUESSES.exceeds("kqxvzjwy" * 100_000, 8)


def test_table_of_secrets(spark):
    rows = [(1, f"a {HEX}"), (1, f"a {HEX}"), (2, None), (3, ""), (None, "secret=12345678"), (4, "long text " * 200_000 + HEX)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as kind", "2 as secrets")
    spans = sorted((r["doc_id"] or 0, [tuple(s) for s in r["secrets"]]) for r in find_secrets(documents, word_ranks()).collect())
    assert spans == [
        (0, [("assign", 0, 15)]), (1, [("hex", 2, 34)]), (1, [("hex", 2, 34)]), (2, []), (3, []), (4, [("hex", 2_000_000, 2_000_032)]),
    ]


def test_documents_job(spark, sf0001):
    from wakeline.llm.queries import document_secrets

    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = document_secrets(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["n_hex"] == sum(len(run) >= 32 for run in re.findall("[0-9a-f]+", texts[row["doc_id"]]))
        assert row["n_access"] == sum(len(run) >= 16 for run in re.findall("AKIA[A-Z0-9]+", texts[row["doc_id"]]))

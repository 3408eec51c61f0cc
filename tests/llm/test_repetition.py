"""Runs of repeated words against a search of all periods, and what collapsing them leaves."""

from hypothesis import given, settings
from hypothesis import strategies as st

import numpy as np

from wakeline.llm.repetition import collapse_runs, describe_runs, runs_in


def every_run(words):
    """All runs as (start, length, period), by trying every period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            smaller = any(words[start + d : start + length] == words[start : start + length - d] for d in range(1, period))
            if at > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            at += at == start
    return sorted(found, key=lambda run: (run[0], run[2]))


@st.composite
def repetitive_texts(draw):
    words = draw(st.lists(st.integers(0, draw(st.sampled_from([1, 3, 40]))), max_size=200))
    for _ in range(draw(st.integers(0, 2))):
        if words:
            start = draw(st.integers(0, len(words) - 1))
            period = draw(st.integers(1, 1 + (len(words) - start) // 4))
            words[start:] = [words[start + (i - start) % period] for i in range(start, len(words))]
    return words


@settings(max_examples=300, deadline=None)
@given(st.lists(repetitive_texts(), min_size=1, max_size=4))
def test_runs_equal_a_search_of_all_periods(texts):
    texts.sort(key=len, reverse=True)
    found = runs_in(np.array(sum(texts, []), dtype=np.int64), np.array([len(t) for t in texts]))
    assert [tuple(run) for run in found.tolist()] == [(i, *run) for i, text in enumerate(texts) for run in every_run(text)]


def test_collapsing_keeps_one_period(spark):
    long = " ".join(["w%d" % i for i in range(700)] * 5)
    rows = [
        (1, "so it it it it it it goes"), (2, "a b c\ta b c\na  b c a b c a end"), (3, None), (4, ""), (5, " plain text  here "),
        (6, long), (6, long), (None, "no no no no no"),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as runs", "1 as start")
    found = sorted(((r["doc_id"] or 0, [tuple(run) for run in r["runs"]], r["text"]) for r in collapse_runs(documents).collect()))
    once = long[: len(long) // 5]
    assert found == [
        (0, [], "no no no no no"), (1, [(1, 6, 1)], "so it goes"), (2, [(0, 13, 3)], "a b c end"), (3, [], ""), (4, [], ""),
        (5, [], "plain text here"), (6, [(0, 3500, 700)], once), (6, [(0, 3500, 700)], once),
    ]
    described = {r["doc_id"]: r for r in describe_runs(documents).collect()}
    assert described[2][:6] == (2, 1, 0, 13, 3, 4333)
    assert described[3][:6] == (3, 0, None, None, None, None) and described[3]["runs_sha256"] == described[4]["collapsed_sha256"]


def test_no_documents(spark):
    assert describe_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0

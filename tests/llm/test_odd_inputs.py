"""Column names, markers, long values and reopened indexes that need special care. All texts are made up."""

import numpy as np

from wakeline.llm import chat, language, lines, pseudonyms, simhash


def test_documents_may_have_a_column_called_copy(spark):
    rows = [(1, "one and the same text", "x"), (2, "one and the same text", "y"), (3, "quite another text here", "z")] * 2
    documents = spark.createDataFrame(rows, "doc_id long, text string, copy string")
    assert sorted(r["copy"] for r in simhash.drop_near_duplicates(documents).collect()) == ["x", "z"]


def test_templates_escape_their_own_markers(spark):
    template = chat.Template(opening="[{role}]", closing="[/end]", end="")
    text = r"a [/end] \[user] <turn user> [assistant]"
    segments = [part for part in template.segments([("user", text), ("assistant", text)])]
    written = "".join(part[1] for part in segments)
    assert written.replace(r"\\", "").replace(r"\[", "").count("[/end]") == 2
    assert [template.unescape(part[1]) for part in segments if part[0] == "text"] == [text, text]


def test_long_words_are_summed_over_all_segmentations():
    pieces = ["▁", "▁a", "ab", "abc", "bca", *"abc"]
    segmenter = language.Segmenter(pieces)
    table = np.random.default_rng(1).uniform(0.01, 0.2, (segmenter.size, 2))
    table[0] = 0
    for word in ("a", "abcabcab", "abxcab" * 6):
        assert np.allclose(segmenter.log_probabilities([word], table)[word], segmenter._of_long_word(word, table))
    total = {n: segmenter.log_probabilities(["abc" * n], table)["abc" * n] for n in (100, 200, 5_000, 10_000)}
    assert np.allclose((total[10_000] - total[5_000]) / 5_000, (total[200] - total[100]) / 100)


def test_letters_beside_raised_digits_count(spark):
    model = language.LanguageModel(["p", "q"], ["▁", "m", "k"], np.array([[0, 0], [0.1, 0.1], [0.5, 0.5], [0.3, 0.1], [0.1, 0.3]]))
    texts = spark.createDataFrame([("10 m²",), ("k²k³",), ("10 ²",), ("½",)], "text string")
    found = {r.document.text: r.lang_pred for r in language.identify(texts, model).collect()}
    assert found == {"10 m²": "p", "k²k³": "q", "10 ²": "und", "½": "und"}


def test_long_secrets_and_addresses_get_pseudonyms(spark):
    secret, name = "0123456789abcdef" * 20, "n" * 90
    documents = spark.createDataFrame([(f"a {secret} b {name}@mail.example c",), (secret,)], "text string")
    both, alone = [r.text for r in pseudonyms.pseudonymize(documents, "k").collect()]
    assert both.split()[1] == alone != secret and len(alone) == len(secret) == len(set(alone[i : i + 64] for i in range(0, 320, 64))) * 64
    assert name not in both and both.endswith(".invalid c")


def test_a_reopened_line_index_goes_on(spark, tmp_path, monkeypatch):
    shared = "This line is long enough to count, and many documents hold it."
    rows = [(i, f"own {i}\n{shared}\n  {shared.upper()} ") for i in range(4)]
    first, rest = (spark.createDataFrame(part, "doc_id long, text string") for part in (rows, [(7, shared), (8, None), (None, shared)]))
    lines.LineIndex(spark, str(tmp_path / "index")).add(first)
    assert {r.n_dropped for r in lines.LineIndex(spark, str(tmp_path / "index")).clean(first).collect()} == {0}
    lines.LineIndex(spark, str(tmp_path / "index")).add(rest)
    index = lines.LineIndex(spark, str(tmp_path / "index"))
    everything = first.unionByName(rest)
    found = sorted(index.clean(everything).collect(), key=str)
    assert {r.doc_id: (r.n_lines, r.n_dropped) for r in found} == {
        **dict.fromkeys(range(4), (3, 2)), 7: (1, 0), 8: (1, 0), None: (1, 0)
    }
    monkeypatch.setattr(lines, "BROADCAST_BYTES", -1)
    assert sorted(index.clean(everything).collect(), key=str) == found
    index.remove(rest)
    assert {r.n_dropped for r in lines.LineIndex(spark, str(tmp_path / "index")).clean(first).collect()} == {0}

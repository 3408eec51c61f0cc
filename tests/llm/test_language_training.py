"""What the language model learns from."""

from wakeline.llm import language


def test_long_runs_of_letters_teach_to_their_end(spark):
    rows = [("k" * 40 + "ab" * 100, "a"), ("k" * 40 + "cd" * 100, "b")]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), ["▁", *"abcdk"])
    found = language.identify(spark.createDataFrame([("abab",), ("cdcd",)], "text string"), model).collect()
    assert {r.document.text: r.lang_pred for r in found} == {"abab": "a", "cdcd": "b"}

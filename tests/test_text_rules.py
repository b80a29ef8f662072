"""Sentence, normalisation and token rules on hand-made bodies."""

import pytest
from pyspark.sql import functions as F

from revlens.functions import text

CASES = [
    ("Great album. Love it.", ["Great album.", "Love it."], [["great", "album"], ["love", "it"]]),
    ('He said "Wow." Then left.', ['He said "Wow."', "Then left."], [["he", "said", "wow"], ["then", "left"]]),
    ("Paid 3.50 for it", ["Paid 3.50 for it"], [["paid", "350", "for", "it"]]),
    ("Café time! !!!", ["Café time!", "!!!"], [["café", "time"], []]),
    ("Don't stop. Re-mix_2!", ["Don't stop.", "Re-mix_2!"], [["dont", "stop"], ["remix_2"]]),
    ("Good.<br />Buy it.", ["Good.<br />Buy it."], [["goodbr", "buy", "it"]]),
    ("Mr. Smith sings. Nice.", ["Mr.", "Smith sings.", "Nice."], [["mr"], ["smith", "sings"], ["nice"]]),
    ("   ", [], []),
    ("", [], []),
    (" \tWhy?!  (Really.)\r\nYes) ok ", ["Why?!", "(Really.)", "Yes) ok"], [["why"], ["really"], ["yes", "ok"]]),
    ('"Open quote. Two.', ['"Open quote.', "Two."], [["open", "quote"], ["two"]]),
    ("Wait... what?? Done!\n\nNext", ["Wait...", "what??", "Done!", "Next"], [["wait"], ["what"], ["done"], ["next"]]),
]


@pytest.fixture(scope="module")
def bodies(spark):
    rows = [(i, body) for i, (body, _, _) in enumerate(CASES)] + [(len(CASES), None)]
    return spark.createDataFrame(rows, "id int, body string")


def test_sentences_and_tokens(bodies):
    out = bodies.select(
        "id",
        text.split_sentences("body").alias("s"),
        F.transform(text.split_sentences("body"), lambda s: text.sentence_tokens(s)).alias("t"),
    ).orderBy("id").collect()
    for row, (body, sentences, tokens) in zip(out, CASES):
        assert row["s"] == sentences, body
        assert row["t"] == tokens, body
    assert out[-1]["s"] is None


def test_count_is_null_for_null_body(bodies):
    counts = {r["id"]: r["n"] for r in bodies.select("id", text.count_sentences("body").alias("n")).collect()}
    assert counts[len(CASES)] is None
    assert counts[7] == 0 and counts[0] == 2


def test_abbreviations_keep_the_sentence_together(spark):
    df = spark.createDataFrame(
        [("Mr. Smith sings. Nice.",), ("See e.g. this. No. 5 is vol. 2.",), ("Dr.. Odd.",), ("xMr. Y.",)], "body string")
    out = [r[0] for r in df.select(text.split_sentences("body", text.DEFAULT_ABBREVIATIONS)).collect()]
    assert out[0] == ["Mr. Smith sings.", "Nice."]
    assert out[1] == ["See e.g. this.", "No. 5 is vol. 2."]
    assert out[2] == ["Dr..", "Odd."]
    assert out[3] == ["xMr.", "Y."]
    plain = [r[0] for r in df.select(text.split_sentences("body", ())).collect()]
    assert plain[0] == ["Mr.", "Smith sings.", "Nice."]


def test_normalize_keeps_unicode_letters(spark):
    df = spark.createDataFrame([("Ünïcode ÅND émoji 😀 é!",)], "s string")
    assert df.select(text.normalize("s")).first()[0] == "ünïcode ånd émoji  e"

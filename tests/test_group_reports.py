"""Reports of small groups in one pass, against those of the stored vectors."""

import numpy as np

from revlens.operators import  sentences
from revlens.plans import similarity
from revlens.plans.common import with_words
from tests.compare import spark_rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_hashed_vectors_of_lists_are_not_moved(spark, odd_dir):
    """Classes are gathered as text, and nothing is shuffled once there are vectors."""
    plan = _plan(similarity.curated_table_similarity_report(spark, odd_dir))
    assert "ArrowEvalPython" in plan and "Exchange" not in plan.split("ArrowEvalPython")[0]


def test_words_are_taken_apart_once(spark):
    rows = [(i, s) for i, s in enumerate(["!!!", "é", "_", "٣ .", " ", "", "Don't", "\U0001f600", "a\u0301", "\u0301"])]
    table = spark.createDataFrame(rows, "id int, sentence string")
    words = with_words(table)
    assert _plan(words).count("regexp_replace") == 1
    assert spark_rows(words) == spark_rows(sentences.with_tokens(table).where("size(tokens) > 0"))

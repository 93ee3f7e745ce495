"""Texts get the writing system of their letters."""

import pandas as pd
import pytest

from tablewright.plans.writing_systems import NO_LABEL, WRITING_SYSTEMS_SQL, label_writing_systems, script_labeller, with_labels

from .sql_check import assert_same


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_labels_equal_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_same(label_writing_systems(spark, data_dir), data_dir, WRITING_SYSTEMS_SQL)


def test_shares_of_letters(spark):
    texts = {
        "hello, 12 🎉": ("Latin", 1.0),
        "Ελληνικά 2024": ("Greek", 1.0),
        "𐌀𐌁𐌂 𠀀": (NO_LABEL, 0.75),
        "𐌀𐌁𐌂": ("Old_Italic", 1.0),
        "abcdefghiж": (NO_LABEL, 0.9),
        "abcdefghijж": ("Latin", 10 / 11),
        " 12 !": (NO_LABEL, 0.0),
        "": (NO_LABEL, 0.0),
        None: (NO_LABEL, 0.0),
    }
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    found = with_labels(rows, "text", script_labeller(spark)).collect()
    assert {r.text: (r.label, pytest.approx(r.confidence)) for r in found} == texts
    assert with_labels(rows.limit(0), "text", script_labeller(spark)).count() == 0


def test_another_function_and_chosen_labels(spark, sf001):
    def long_or_short(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"label": ["long" if len(t or "") > 200 else "short" for t in texts], "confidence": 1.0})

    every = label_writing_systems(spark, sf001, long_or_short).groupBy("label").count().collect()
    chosen = label_writing_systems(spark, sf001, long_or_short, labels=["long"]).groupBy("label").count().collect()
    assert {r.label for r in every} == {"long", "short"} and chosen == [r for r in every if r.label == "long"]

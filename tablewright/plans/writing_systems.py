"""Label texts with the writing system of their letters, or by any other function over batches of texts."""

from __future__ import annotations

import sys
from collections.abc import Callable, Collection, Sequence

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import ship_by_value, table

#: From a batch of texts, some of them None, to the columns ``label`` and ``confidence`` (0 to 1).
Labeller = Callable[[pd.Series], pd.DataFrame]

NO_LABEL = "No labels detected"
#: Scripts of characters that belong to no writing system alone.
SHARED_SCRIPTS = ("Common", "Inherited", "Unknown")


def script_names(spark: SparkSession) -> list[str]:
    """Unicode's names of the scripts that have letters of their own, such as Latin or Old_Italic."""
    scripts = spark.sparkContext._jvm.java.lang.Character.UnicodeScript.values()
    names = [script.name().title() for script in scripts]
    return [name for name in names if name not in SHARED_SCRIPTS]


def letter_ranges(names: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points in ranges, as lengths and the script's place in ``names``: -1 where they are no letters, or
    letters of another script."""
    letters = "".join(regex.findall(r"\p{L}+", "".join(map(chr, range(sys.maxunicode + 1)))))
    codes = np.fromiter(map(ord, letters), np.int64, len(letters))
    script = np.full(sys.maxunicode + 1, -1, np.int16)
    for k, name in enumerate(names):
        for run in regex.finditer(rf"\p{{Script={name}}}+", letters):
            script[codes[run.start() : run.end()]] = k
    starts = np.concatenate([[0], np.flatnonzero(np.diff(script)) + 1])
    return np.diff(starts, append=len(script)), script[starts]


def script_labeller(spark: SparkSession) -> Labeller:
    """Labels a text with its most frequent script. The confidence is that script's share of the letters."""
    names = script_names(spark)
    lengths, scripts = letter_ranges(names)

    def label(texts: pd.Series) -> pd.DataFrame:
        of_code, found = np.repeat(scripts, lengths), []
        for text in texts:
            script = of_code[np.frombuffer((text or "").encode("utf-32-le"), np.uint32)]
            counts = np.bincount(script[script >= 0])
            found.append((names[counts.argmax()], counts.max() / counts.sum()) if len(counts) else (None, 0.0))
        return pd.DataFrame(found, columns=["label", "confidence"])

    return label


def with_labels(rows: DataFrame, text: str, labeller: Labeller, above: float = 0.9, labels: Collection[str] | None = None) -> DataFrame:
    """``rows`` with ``label`` and ``confidence`` of their column ``text``.

    Labels need a confidence greater than ``above``; other rows get ``NO_LABEL``. ``labels`` chooses the rows to
    return by their label, by default all.
    """
    ship_by_value(labeller)
    found = F.pandas_udf(labeller, "label string, confidence double")(F.col(text))
    labelled = rows.withColumn("label", found).withColumns({"confidence": F.col("label.confidence"), "label": F.col("label.label")})
    sure = F.coalesce(F.when(F.col("confidence") > above, F.col("label")), F.lit(NO_LABEL))
    labelled = labelled.withColumn("label", sure)
    return labelled if labels is None else labelled.where(F.col("label").isin(*labels))


def label_writing_systems(spark: SparkSession, data_dir: str, labeller: Labeller | None = None, labels: Collection[str] | None = None) -> DataFrame:
    """Writing systems of all documents and reviews, to route each text to a model that can read it."""
    documents = table(spark, data_dir, "documents").select(F.lit("document").alias("source"), F.col("doc_id").alias("id"), "text")
    reviews = table(spark, data_dir, "reviews").select(F.lit("review").alias("source"), F.col("review_id").alias("id"), F.col("review_text").alias("text"))
    return with_labels(documents.union(reviews), "text", labeller or script_labeller(spark), labels=labels).drop("text")


# Expected labels in SQL, for texts in these scripts.
_SCRIPTS = ("Latin", "Cyrillic", "Greek", "Han", "Hiragana", "Katakana", "Hangul", "Arabic", "Hebrew", "Devanagari", "Thai")
WRITING_SYSTEMS_SQL = (
    r"""
WITH t AS (SELECT 'document' AS source, doc_id AS id, text FROM documents
           UNION ALL SELECT 'review', review_id, review_text FROM reviews),
l AS (SELECT source, id, regexp_replace(coalesce(text, ''), '\P{L}|\p{Common}|\p{Inherited}', '', 'g') AS letters FROM t),
s AS (SELECT source, id, length(letters) AS n, list_max(["""
    + ", ".join(rf"{{'n': length(regexp_replace(letters, '\P{{{name}}}', '', 'g')), 'label': '{name}'}}" for name in _SCRIPTS)
    + f"""]) AS most FROM l)
SELECT source, id, CASE WHEN n > 0 AND most.n / n > 0.9 THEN most.label ELSE '{NO_LABEL}' END AS label,
       CASE WHEN n > 0 THEN most.n / n ELSE 0 END AS confidence
FROM s
"""
)

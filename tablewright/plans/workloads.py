"""Text and table workloads: word totals saved as a table and CSV, the top
word per corpus, unnested top tokens and tag keys, labelling with a
caller-supplied function, and a text quality classifier.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordering import with_position
from ..sources.files import write_files
from ..workspace import run_dir, ship_by_value, table

APOSTROPHE = "'"


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word totals across corpora (words with an apostrophe left out), ranked, saved as a table and as CSV."""
    w = table(spark, data_dir, "word_counts")
    totals = (
        w.where((F.col("word_count") > 0) & ~F.col("word").contains(APOSTROPHE))
        .groupBy("word")
        .agg(F.sum("word_count").alias("total"))
    )
    ranked = with_position(totals, [F.col("total").desc(), F.col("word").asc()], "rank").select("rank", "word", "total")
    base = run_dir(spark, "word-count")
    ranked.write.mode("errorifexists").parquet(os.path.join(base, "word_totals"))
    stored = spark.read.parquet(os.path.join(base, "word_totals"))
    write_files(stored.orderBy("rank"), os.path.join(base, "word_totals_csv"), "csv")
    return stored


WORD_COUNT_JOB_SQL = """
SELECT row_number() OVER (ORDER BY sum(word_count) DESC, word) AS rank, word, sum(word_count) AS total
FROM word_counts WHERE word_count > 0 AND NOT contains(word, '''') GROUP BY word
"""

# Stop words left out before picking each corpus's top word.
STOP_WORDS = ("a", "and", "i", "in", "is", "it", "me", "my", "not", "of", "that", "the", "to", "with", "you")


def top_word_per_corpus(spark: SparkSession, data_dir: str, stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """The most frequent non-stop word of each corpus after lower-casing (ties: greater lowered word)."""
    w = table(spark, data_dir, "word_counts").select("corpus", F.lower("word").alias("lw"), "word_count")
    kept = w.where(~F.col("lw").isin(*stop_words))
    best = kept.groupBy("corpus").agg(F.max(F.struct("word_count", "lw")).alias("best"))
    return best.select("corpus", F.col("best.lw").alias("word"), F.col("best.word_count").alias("count"))


TOP_WORD_PER_CORPUS_SQL = """
SELECT corpus, best.w AS word, best.c AS count FROM (
  SELECT corpus, max(struct_pack(c := word_count, w := lower(word))) AS best FROM word_counts
  WHERE lower(word) NOT IN ('a','and','i','in','is','it','me','my','not','of','that','the','to','with','you')
  GROUP BY corpus)
"""


def _top(df: DataFrame, kind: str, k: int) -> DataFrame:
    top = df.orderBy(F.col("n").desc(), F.col("token").asc()).limit(k)
    return with_position(top, [F.col("n").desc(), F.col("token").asc()], "rank").select(
        F.lit(kind).alias("kind"), F.col("rank").cast("int").alias("rank"), "token", "n"
    )


def unnest_top_tags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent name tokens of parts and tag keys of the feed, unnested and counted."""
    parts = table(spark, data_dir, "part").select(F.explode(F.split("p_name", " ")).alias("token"))
    tokens = parts.where(F.col("token") != "").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    feed = table(spark, data_dir, "feed_records").dropDuplicates(["seq"]).select(F.explode(F.map_keys("tags")).alias("token"))
    keys = feed.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    return _top(tokens, "token", k).unionByName(_top(keys, "tag_key", k))


UNNEST_TOP_TAGS_SQL = """
WITH t AS (SELECT unnest(string_split(p_name, ' ')) AS token FROM part),
tc AS (SELECT token, count(*) AS n FROM t WHERE token <> '' GROUP BY token),
f AS (SELECT unnest(map_keys(tags)) AS token FROM (SELECT DISTINCT ON (seq) * FROM feed_records)),
fc AS (SELECT token, count(*) AS n FROM f GROUP BY token)
SELECT 'token' AS kind, CAST(rank AS INTEGER) AS rank, token, n FROM
  (SELECT token, n, row_number() OVER (ORDER BY n DESC, token) AS rank FROM tc) WHERE rank <= 10
UNION ALL
SELECT 'tag_key', CAST(rank AS INTEGER), token, n FROM
  (SELECT token, n, row_number() OVER (ORDER BY n DESC, token) AS rank FROM fc) WHERE rank <= 10
"""


# Unicode ranges that decide a document's script label.
SCRIPT_PATTERNS = {
    "latin": r"[A-Za-zÀ-ɏ]",
    "cyrillic": r"[Ѐ-ӿ]",
    "greek": r"[Ͱ-Ͽ]",
    "cjk": r"[぀-ヿ㐀-䶿一-鿿가-힯]",
    "arabic": r"[؀-ۿ]",
}


def script_labeller(texts: pd.Series) -> pd.DataFrame:
    """Label texts by their dominant script; confidence is that script's share of the letters."""
    counts = pd.DataFrame({name: texts.fillna("").str.count(p) for name, p in SCRIPT_PATTERNS.items()})
    total = counts.sum(axis=1)
    label = counts.idxmax(axis=1).where(total > 0, None)
    conf = (counts.max(axis=1) / total.where(total > 0)).fillna(0.0)
    return pd.DataFrame({"label": label, "confidence": conf.astype(float)})


def enrich(
    df: DataFrame,
    text_col: str,
    labeller: Callable[[pd.Series], pd.DataFrame] = script_labeller,
    min_confidence: float = 0.8,
    fallback: str = "unknown",
) -> DataFrame:
    """Label each row with ``labeller`` (vectorised over Arrow batches), keeping labels at or above
    ``min_confidence`` and ``fallback`` otherwise."""

    ship_by_value(labeller)

    @F.pandas_udf("struct<label:string, confidence:double>")
    def label_udf(texts: pd.Series) -> pd.DataFrame:
        return labeller(texts)

    labelled = df.withColumn("_l", label_udf(F.col(text_col)))
    kept = F.when(F.col("_l.confidence") >= F.lit(min_confidence), F.col("_l.label")).otherwise(F.lit(fallback))
    return labelled.withColumn("label", F.coalesce(kept, F.lit(fallback))).withColumn(
        "confidence", F.col("_l.confidence")
    ).drop("_l")


def udf_enrich(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("latin", "cyrillic", "greek", "cjk", "arabic")) -> DataFrame:
    """Documents labelled by dominant script with a confidence floor and fallback, filtered to confident labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    out = enrich(docs, "text").where(F.col("label").isin(*keep))
    return out.select("doc_id", "lang", "label", "confidence")


def text_classifier(spark: SparkSession, data_dir: str, holdout_mod: int = 10, holdout_rest: int = 3) -> DataFrame:
    """Logistic regression on hashed term counts of lower-cased text for document quality.

    Labelled documents with ``doc_id mod 10 = 3`` are held out and scored;
    the rest train the model, which is saved with the run.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").cast("double").alias("label"))
    data = docs.join(labels, "doc_id")
    hold = (F.col("doc_id") % holdout_mod) == holdout_rest
    train, test = data.where(~hold & F.col("label").isNotNull()), data.where(hold)
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\s+", toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=262144),
            LogisticRegression(maxIter=10, regParam=0.001),
        ]
    )
    model = pipeline.fit(train)
    model.write().save(os.path.join(run_dir(spark, "text-classifier"), "model"))
    scored = model.transform(test)
    p1 = vector_to_array("probability")[1]
    return scored.select("doc_id", p1.alias("probability"), (p1 > 0.5).cast("int").alias("prediction"))

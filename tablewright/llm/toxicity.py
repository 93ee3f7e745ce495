"""Toxic passages by maximum-scoring segments.

Words get the log-odds of toxic against clean labelled documents, with a Dirichlet prior that holds rare words
back. A word that was rarely seen is scored by its beginning, so inflected forms count. Every other word costs
a little, and one linear scan finds all segments whose sum can't be raised by growing or shrinking them.
Chance alone gives longer texts higher sums; extreme-value statistics say how many such segments a text of
that length would show, and a logistic curve turns this into the probability of a toxic label.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.shingles import REMEMBERED_WORDS
from tablewright.workspace import reread, run_dir, ship_by_value, table

#: Labels used at most (16 bytes each, sent to every executor); more are thinned out by a hash of the id.
MAX_LABELLED = 500_000
#: Weighted words and beginnings, the most significant first.
MAX_WEIGHTS = 50_000
#: Characters of the beginnings that stand for rarer words.
BEGINNINGS = (6, 5, 4)
#: Documents' worth of prior belief that a word is as frequent in toxic documents as in clean ones.
PRIOR_DOCUMENTS = 10
#: The prior adds at least so much to a word's documents of either label. Its share of ``PRIOR_DOCUMENTS`` alone
#: would shrink with the number of labels, and with it what is known of words that no clean document has.
MIN_PRIOR = 0.5
MIN_LOG_ODDS, MIN_TOXIC_DOCUMENTS = 3.0, 4
#: What each word without a weight costs a segment.
DRIFT = 0.1
#: Segments of any positive score that chance gives a word of clean text (the K of extreme-value statistics).
CHANCE_SEGMENTS = 1e-4
#: A passage is reported if chance gives fewer such ones than this in a text of its length.
SIGNIFICANT = 0.01
TOXIC = 0.7

_WORD = re.compile(r"[^\W\d_]+")


def _units(word: str) -> list[str]:
    """The word and its beginnings, longest first; beginnings are marked by a hyphen."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]


def word_weights(labelled: DataFrame) -> dict[str, float]:
    """Log-odds of words and beginnings that mark toxic documents. ``labelled`` has ``text`` and ``toxic``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                words = set(_WORD.findall((text.as_py() or "").lower()))
                counts[toxic].update({unit for word in words for unit in _units(word)})
        units = list(counts[1])  # the others can't get a weight
        for k in range(0, len(units), 10_000):
            part = units[k : k + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), pa.array([counts[1][u] for u in part]), pa.array([counts[0][u] for u in part])], ["unit", "toxic", "clean"])
        clean = [u for u in counts[0] if u not in counts[1]]
        for k in range(0, len(clean), 10_000):
            part = clean[k : k + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), pa.array([0] * len(part)), pa.array([counts[0][u] for u in part])], ["unit", "toxic", "clean"])

    ship_by_value(count)
    n_toxic, n_clean = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not n_toxic or not n_clean:
        return {}
    counts = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(count, "unit string, toxic bigint, clean bigint")
    counts = counts.groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") >= MIN_TOXIC_DOCUMENTS)
    prior = F.greatest(PRIOR_DOCUMENTS * (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean), F.lit(MIN_PRIOR))

    def log_odds(found: Column, documents: int) -> Column:
        return F.log((found + prior) / (documents + PRIOR_DOCUMENTS - found - prior + 1))

    weight = log_odds(F.col("toxic"), n_toxic) - log_odds(F.col("clean"), n_clean)
    deviation = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    rows = counts.select("unit", weight.alias("weight"), (weight / deviation).alias("z"))
    best = rows.where(F.col("weight") >= MIN_LOG_ODDS).orderBy(F.desc("z"), "unit").limit(MAX_WEIGHTS)
    return {row.unit: row.weight for row in best.collect()}


def maximal_segments(scores: list[tuple[int, float]], length: int) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, end, sum) of ``length`` words, in linear time.

    ``scores`` has the places and scores of the words with a weight, in order; all others cost ``DRIFT``.
    """
    found: list[tuple[int, int, float, float]] = []  # first word, end, sum before, sum after
    total, last = 0.0, -1
    for place, score in scores:
        before = total - DRIFT * (place - last - 1)
        total, last = before + score, place
        if score <= 0:
            continue
        segment = (place, place + 1, before, total)
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= segment[2]:
                k -= 1
            if k < 0 or found[k][3] >= segment[3]:
                break
            segment = (found[k][0], segment[1], found[k][2], segment[3])
            del found[k:]
        found.append(segment)
    return [(start, end, after - before) for start, end, before, after in found]


def chance_rate(weights: dict[str, float]) -> float:
    """The lambda of extreme-value statistics: at which exp(lambda * score) averages 1 over clean words, taking
    a weighted word as exp(weight) times rarer than one in a hundred."""
    values = np.array(list(weights.values()) or [1.0])
    rare = np.exp(-values) / (100 * len(values))
    low, high = 0.0, 10.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = (1 - rare.sum()) * math.exp(-DRIFT * middle) + (rare * np.exp(middle * values)).sum()
        low, high = (middle, high) if mean < 1 else (low, middle)
    return low


def toxic_passages(documents: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``doc_id``, ``evidence`` and ``passages`` of every document: the significant segments as first word, end
    and score. ``evidence`` is minus the log of the number of segments that chance gives; 0 without any."""
    rate = chance_rate(weights)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float | None] = {}
        for batch in batches:
            evidence, passages = [], []
            for text in batch.column(1):
                words = _WORD.findall((text.as_py() or "").lower())
                scores = []
                for place, word in enumerate(words):
                    if word not in known:
                        if len(known) >= REMEMBERED_WORDS:
                            known.clear()
                        known[word] = next((weights[unit] for unit in _units(word) if unit in weights), None)
                    if (score := known[word]) is not None:
                        scores.append((place, score))
                segments = [(a, b, s, rate * s - math.log(CHANCE_SEGMENTS * len(words))) for a, b, s in maximal_segments(scores, len(words))]
                strong = [s for s in segments if s[3] > -math.log(SIGNIFICANT)]
                passages.append([{"first": a, "end": b, "score": s} for a, b, s, _ in strong])
                evidence.append(float(sum(s[3] for s in strong) or max([0.0, *(s[3] for s in segments)])))
            kind = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(evidence, pa.float64()), pa.array(passages, kind)], ["doc_id", "evidence", "passages"])

    ship_by_value(scan)
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id bigint, evidence double, passages array<struct<first int, end int, score double>>"
    )


def calibration(labelled: DataFrame) -> tuple[float, float]:
    """Offset and slope of the logistic curve from ``evidence`` to ``toxic``, fitted on counts of rounded,
    bounded evidence. One made-up document of either label keeps the curve finite."""
    step = F.least(F.round("evidence"), F.lit(50)).alias("step")
    rows = labelled.groupBy(step).agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).collect()
    x = np.array([0.0, 50.0] + [r.step for r in rows])
    n, y = np.array([1.0, 1.0] + [r.n for r in rows]), np.array([0.5, 0.5] + [r.toxic for r in rows])
    design, fit = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ fit))
        curve = design.T @ ((n * p * (1 - p))[:, None] * design) + 1e-3 * np.eye(2)
        fit = fit + np.clip(np.linalg.solve(curve, design.T @ (y - n * p) - 1e-3 * fit), -1, 1)
    return float(fit[0]), float(fit[1])


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (probability of a toxic label), ``predicted`` (1 from 0.7) and ``passages``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) of some documents; null labels are passed over, and
    without labels of both kinds every score is low. Null and empty texts show no evidence. A null ``doc_id``
    stays null, repeated rows get equal scores, an empty table gives no rows, other columns are ignored.
    """
    spark = documents.sparkSession
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
    if (n := labels.count()) > MAX_LABELLED:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * MAX_LABELLED / n))
    labels = F.broadcast(labels)
    documents = documents.select("doc_id", "text")
    weights = word_weights(documents.join(labels, "doc_id"))
    scored = reread(spark, toxic_passages(documents, weights), run_dir(spark, "toxicity") + "/evidence")
    offset, slope = calibration(scored.join(labels, "doc_id")) if weights else (-5.0, 0.0)
    scored = scored.withColumn("score", 1 / (1 + F.exp(-(offset + slope * F.least("evidence", F.lit(50.0))))))
    return scored.select("doc_id", "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "passages")


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of two thirds of the ids."""
    documents = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").where(~_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    scored = toxicity(documents, labels)
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "passages")

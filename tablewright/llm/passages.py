"""Drop passages that several documents share, wherever they begin and however their lines are broken.

A passage is a run of 50 words. Hashing every run of every text would move more bytes than the texts have, so
each run first stands under its least hash of 25 words: equal runs have the same one, and neighbouring runs
mostly share it. Only runs whose least hash occurs in several rows are then compared themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.shingles import WordHashes, split_words
from tablewright.workspace import reread, run_dir, ship_by_value

PASSAGE_WORDS = 50
ANCHOR_WORDS = 25
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD = re.compile(rb"\S+")


def run_hashes(of_word: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, from the words' hashes: differences of a running polynomial."""
    powers, inverses = (np.cumprod(np.full(len(of_word), base, np.uint64)) for base in (_BASE, _INVERSE))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(of_word * powers)])
    values = (total[size:] - total[:-size]) * inverses[: len(of_word) - size + 1]
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return (values ^ (values >> np.uint64(29))).view(np.int64)


def passage_anchors(of_word: np.ndarray) -> np.ndarray:
    """The least hash of ``ANCHOR_WORDS`` words in each run of ``PASSAGE_WORDS``."""
    inside = PASSAGE_WORDS - ANCHOR_WORDS + 1
    return np.lib.stride_tricks.sliding_window_view(run_hashes(of_word, ANCHOR_WORDS), inside).min(axis=1)


def without_runs(text: str, starts: np.ndarray) -> str:
    """The text without the runs that start at these words. Of the white space around a gap, the side with more
    line breaks stays."""
    raw = text.encode()
    words = [m.span() for m in _WORD.finditer(raw)]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + PASSAGE_WORDS, -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(change[:-1]) > 0, [0]]).astype(np.int8)))
    kept, done = [], 0
    for first, end in edges.reshape(-1, 2).tolist():
        before = words[first - 1][1] if first else 0
        after = words[end][0] if end < len(words) else len(raw)
        gaps = [raw[before : words[first][0]]] * (end < len(words)) + [raw[words[end - 1][1] : after]] * (first > 0)
        kept += [raw[done:before], max(gaps, key=lambda gap: gap.count(b"\n"), default=b"")]
        done = after
    return b"".join([*kept, raw[done:]]).decode()


def drop_shared_passages(documents: DataFrame) -> DataFrame:
    """All documents without the runs of 50 words that another document has too; a run's first place keeps it.

    Words stand between ASCII white space and are compared with A-Z in lower case. Documents are told apart by id
    and text, so rows that repeat both count as one and lose the same. Null texts stay null, a document may be
    left with an empty text, and other columns pass through, whatever their names. An empty table stays empty.
    """
    spark = documents.sparkSession
    path = run_dir(spark, "passages")
    document = ["_of", "_key"]
    keyed = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("_of"), F.xxhash64("text").alias("_key"))

    def hashed(text: pa.Scalar, hashes: WordHashes) -> np.ndarray | None:
        words = split_words(text.as_py())
        return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)) if len(words) >= PASSAGE_WORDS else None

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for k, text in enumerate(batch.column(2)):
                if (of_word := hashed(text, hashes)) is not None:
                    found = np.unique(passage_anchors(of_word))
                    yield pa.RecordBatch.from_arrays([pa.repeat(batch.column(0)[k], len(found)), pa.repeat(batch.column(1)[k], len(found)), pa.array(found)], [*document, "anchor"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for k, text in enumerate(batch.column(2)):
                of_word = hashed(text, hashes)
                starts = np.flatnonzero(np.isin(passage_anchors(of_word), batch.column(3)[k].values.to_numpy()))
                found = run_hashes(of_word, PASSAGE_WORDS)[starts]
                yield pa.RecordBatch.from_arrays([pa.repeat(batch.column(0)[k], len(found)), pa.repeat(batch.column(1)[k], len(found)), pa.array(found), pa.array(starts, pa.int32())], [*document, "run", "start"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(1), batch.column(2), strict=True)
            texts = pa.array([without_runs(text.as_py(), starts.values.to_numpy()) for text, starts in pairs], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], ["row", "text"])

    for task in (anchors, runs, cut):
        ship_by_value(task)
    texts = keyed.select(*document, F.col("row.text").cast("binary").alias("text"))
    anchored = reread(spark, texts.mapInArrow(anchors, "_of bigint, _key bigint, anchor bigint"), f"{path}/anchors")
    several = anchored.groupBy("anchor").count().where("count > 1").select("anchor")
    wanted = anchored.join(several, "anchor").groupBy(*document).agg(F.collect_set("anchor").alias("anchors"))
    wanted = wanted.select(F.col("_of").alias("_id"), F.col("_key").alias("_text"), "anchors")
    same = F.col("_of").eqNullSafe(F.col("_id")) & F.col("_key").eqNullSafe(F.col("_text"))
    compared = texts.join(wanted, same).select(*document, "text", "anchors").mapInArrow(runs, "_of bigint, _key bigint, run bigint, start int")
    compared = reread(spark, compared, f"{path}/runs")
    place = F.struct(*document, "start")
    counted = compared.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    shared = counted.where(~(F.col("first._of").eqNullSafe(F.col("last._of")) & F.col("first._key").eqNullSafe(F.col("last._key"))))
    gone = compared.join(shared.select("run", "first"), "run").where(~place.eqNullSafe(F.col("first")))
    gone = gone.groupBy(F.col("_of").alias("_id"), F.col("_key").alias("_text")).agg(F.collect_set("start").alias("starts"))
    gone = reread(spark, gone, f"{path}/gone")
    # Only texts that change go through Python.
    changed = keyed.join(gone, same).select("row", "row.text", "starts")
    changed = changed.mapInArrow(cut, T.StructType().add("row", documents.schema).add("text", "string"))
    changed = changed.select(*(F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns))
    return keyed.join(gone, same, "left_anti").select("row.*").union(changed)

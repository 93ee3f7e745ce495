"""Prepare a corpus for training: from documents to packed token sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder with the input
tables. All but the last return documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.decontamination import contained_items
from tablewright.llm.line_dedup import drop_repeated_lines
from tablewright.llm.near_duplicates import near_duplicates
from tablewright.llm.packing import pack_documents
from tablewright.llm.passages import drop_shared_passages
from tablewright.llm.toxicity import toxicity
from tablewright.workspace import reread, run_dir, table


def _without(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    return docs.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic, as learnt from the labelled ones."""
    scored = toxicity(docs, table(spark, sf_dir, "labels"))
    return _without(docs, scored.where("predicted = 1"))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that ten others have, or passages that one other has; the first place keeps them.
    A document that loses every line goes."""
    cleaned = drop_repeated_lines(docs, passage_documents=2, keep_first=True)
    left = cleaned.where("n_dropped = 0 OR btrim(text) != ''")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, without passages that another of these documents has. Cut
    earlier, near copies would be left as scraps that resemble nothing."""
    single = reread(spark, _without(docs, near_duplicates(docs).where("NOT kept")), run_dir(spark, "near-duplicates") + "/single")
    left = drop_shared_passages(single.withColumn("had_text", F.expr("btrim(text) != ''")))
    left = left.where("btrim(text) != '' OR had_text IS NOT TRUE")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return _without(docs, contained_items(docs, table(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents, placed in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each result is written and read again, so a stage that loses an
    executor starts from files."""
    docs, path = table(spark, sf_dir, "documents"), run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = reread(spark, stage(spark, docs, sf_dir), os.path.join(path, name))
    return docs

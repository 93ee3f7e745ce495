"""Find benchmark items inside documents.

A test item is short and a document long, so their similarity is tiny even where one contains the other.
Containment is searched instead. Items are partitioned by size: one of n shingles may miss a fifth of them,
so its sketch holds its n / 5 + 1 smallest shingle hashes, of which a document that contains the item must
have at least one. Documents are read once for these hashes; those that show one are compared on all
shingles of the item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.workspace import reread, run_dir, table

SHINGLE_WORDS = 5
#: Per cent of an item's distinct shingles that a document must hold.
CONTAINED = 80
#: Sketch hashes (16 bytes each) that are sent to every executor; more are joined by a shuffle.
MAX_BROADCAST_HASHES = 2_000_000


def shingle_hashes(text: Column) -> Column:
    """Hashes of all five-word shingles, of letters and digits in lower case; none for shorter texts."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _shingles(rows: DataFrame, key: str) -> DataFrame:
    """One row per shingle: ``key`` and ``shingle``."""
    hashed = rows.select(key, shingle_hashes(F.col("text")).alias("words")).where(F.size("words") >= SHINGLE_WORDS)
    parts = ", ".join(f"words[i + {k}]" for k in range(SHINGLE_WORDS))
    every = F.expr(f"transform(sequence(0, size(words) - {SHINGLE_WORDS}), i -> xxhash64({parts}))")
    return hashed.select(key, F.explode(F.array_distinct(every)).alias("shingle"))


def _bounded(side: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(side) if rows <= MAX_BROADCAST_HASHES else side


def contained_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` (0.8 to 1) for every item that a document contains.

    Texts are compared as letters and digits in lower case. Null, empty and shorter texts than five words
    contain nothing and are found nowhere. Rows without an id are passed over, repeated rows count as one,
    empty tables give no rows, and other columns are ignored.
    """
    spark = documents.sparkSession
    path = run_dir(spark, "decontamination")
    documents = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    of_item = _shingles(items.select("item_id", "text").where("item_id IS NOT NULL"), "item_id").distinct()
    hashes = F.sort_array(F.collect_list("shingle"))
    sized = of_item.groupBy("item_id").agg(hashes.alias("shingles")).withColumn("n_shingles", F.size("shingles"))
    sized = reread(spark, sized, f"{path}/items")
    missing = F.floor(F.col("n_shingles") * (100 - CONTAINED) / 100).cast("int")
    sketches = sized.select(F.explode(F.slice("shingles", 1, missing + 1)).alias("shingle")).distinct()
    in_sketches = _bounded(sketches, sketches.count())
    suspects = reread(spark, _shingles(documents, "doc_id").join(in_sketches, "shingle", "left_semi").select("doc_id").distinct(), f"{path}/suspects")
    full = sized.select("item_id", "n_shingles", F.explode("shingles").alias("shingle"))
    of_suspects = _shingles(documents.join(suspects, "doc_id", "left_semi"), "doc_id").distinct()
    shared = of_suspects.join(_bounded(full, full.count()), "shingle").groupBy("doc_id", "item_id", "n_shingles").agg(F.count("*").alias("shared"))
    found = shared.where(100 * F.col("shared") >= CONTAINED * F.col("n_shingles"))
    return found.select("doc_id", "item_id", (F.col("shared") / F.col("n_shingles")).alias("containment"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in the corpus, by document."""
    return contained_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))

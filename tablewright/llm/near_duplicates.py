"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

Every permutation of the shingle hashes gives two signature values, the smallest and the largest hash, so a
signature needs half the hashing. Both values agree between two sets with the probability of their Jaccard
similarity, and the values are banded as usual.

Documents with equal shingle sets are first folded into one. Those that share a band with others form
families, and inside a family the full sets are compared, in blocks of bounded size. Only links that join two
parts of a family leave a task, so a large group of copies yields no more rows than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.shingles import WordHashes, shingle_hashes, split_words
from tablewright.workspace import reread, run_dir, ship_by_value, table

#: 40 bands of 6 values: a pair of similarity 0.8 shares none with a probability of 5 in a million, one of
#: similarity 0.2 shares one with 3 in a thousand.
BANDS, BAND_VALUES = 40, 6
#: Members of a family that are compared with as many others in one task.
BLOCK_MEMBERS = 512

#: Bits of the filter that spares the texts of documents without a family a shuffle: 4 MB, whatever the input.
#: Some others pass it by chance, and a join drops them.
FILTER_BITS = 1 << 25
#: Bits of one row that Spark's bitmap aggregate returns.
BITMAP_BITS = 1 << 15

_FACTORS = np.random.default_rng(20).integers(1 << 62, 1 << 63, BANDS * BAND_VALUES // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def min_max_bands(sets: list[np.ndarray]) -> np.ndarray:
    """One row of band hashes for each non-empty set."""
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]]).astype(np.int64)
    hashes = np.concatenate(sets)
    bands = np.zeros((len(sets), BANDS), np.uint64)
    values = np.empty((2, len(sets)), np.uint64)
    permuted = np.empty_like(hashes)
    for k, factor in enumerate(_FACTORS):
        np.multiply(hashes, factor, out=permuted)
        np.minimum.reduceat(permuted, starts, out=values[0])
        np.maximum.reduceat(permuted, starts, out=values[1])
        band = 2 * k // BAND_VALUES
        for value in values:
            mixed = (bands[:, band] ^ value) * np.uint64(0xFF51AFD7ED558CCD)
            bands[:, band] = mixed ^ (mixed >> np.uint64(32)) ^ np.uint64(band + 1)
    return bands.view(np.int64)


def signatures(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets, null for empty ones) and ``bands``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for whole in batches:
            for batch in (whole.slice(k, 500) for k in range(0, whole.num_rows, 500)):
                sets = [shingle_hashes(split_words(text.as_py()), hashes, shingle_words) for text in batch.column(1)]
                full = [s for s in sets if len(s)]
                bands = iter(min_max_bands(full).tolist() if full else [])
                columns = {
                    "doc_id": batch.column(0),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_key": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    "bands": pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64())),
                }
                yield pa.RecordBatch.from_pydict(columns)

    ship_by_value(sign)
    return _narrow(documents).mapInArrow(sign, "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>")


def _narrow(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))


def linked_parts(sets: list[np.ndarray], first: np.ndarray, percent: int) -> np.ndarray:
    """The part of each set, where sets with a similarity of at least ``percent`` belong to one part.
    Those marked in ``first`` are compared with all."""
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    part, marked = np.arange(len(sets)), np.zeros(ids.max() + 1, bool)
    for k in np.flatnonzero(first):
        own = ids[starts[k] : ends[k]]
        marked[own] = True
        shared = np.add.reduceat(marked[ids], starts, dtype=np.int64)
        marked[own] = False
        joined = np.unique(part[100 * shared >= percent * (sizes[k] + sizes - shared)])
        if len(joined) > 1:
            part[np.isin(part, joined)] = joined[0]
    return part


def _slot() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))


def member_filter(families: DataFrame) -> np.ndarray:
    """A bit for the slot of each document that has a family, eight to a byte."""
    slots = families.select(_slot().alias("slot"))
    part, bit = F.shiftright("slot", 15).alias("part"), F.col("slot") % BITMAP_BITS
    bits = np.zeros((FILTER_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in slots.groupBy(part).agg(F.bitmap_construct_agg(bit).alias("bits")).toLocalIterator():
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def family_links(documents: DataFrame, families: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (``node``, ``component``) that hold the similar documents of each family together."""

    members = documents.sparkSession.sparkContext.broadcast(member_filter(families))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, bits = WordHashes(), members.value
        for whole in batches:
            slots = whole.column(2).to_numpy()
            likely = whole.filter(pa.array((bits[slots >> 3] >> (slots & 7) & 1).astype(bool)))
            for batch in (likely.slice(k, 500) for k in range(0, likely.num_rows, 500)):
                sets = [shingle_hashes(split_words(text.as_py()), hashes, shingle_words).tobytes() for text in batch.column(1)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    def compare(group: pa.Table) -> pa.Table:
        doc_ids = group.column("doc_id").to_numpy()
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in group.column("shingles")]
        part = linked_parts(sets, group.column("first").to_numpy(), percent)
        order = np.lexsort((doc_ids, part))
        lead = np.concatenate([[True], part[order][1:] != part[order][:-1]])
        leader = doc_ids[order][np.flatnonzero(lead)[np.cumsum(lead) - 1]]
        return pa.table({"node": doc_ids[order][~lead], "component": leader[~lead]})

    ship_by_value(read)
    sets = _narrow(documents).where("doc_id IS NOT NULL").withColumn("slot", _slot()).mapInArrow(read, "doc_id bigint, shingles binary")
    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias("blocks"))
    own, other = F.col("block"), F.col("other")
    dealt = (
        sets.join(families, "doc_id")
        .join(blocks, "family")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "family", "shingles", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), (own <= other).alias("first"))
    )
    return dealt.groupBy("family", "low", "high").applyInArrow(compare, "node bigint, component bigint")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Documents are linked when their sets of distinct ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent`` per cent; ``component_id`` is the smallest ``doc_id`` that links lead to, and
    the document with that id is kept. A text with fewer words is one shingle. Null and empty texts have no
    shingles and are linked with nothing. Repeated rows share an id and so their verdict; rows without an id
    are kept, with a null component. An empty table gives no rows, and other columns are ignored.
    """
    spark = documents.sparkSession
    path = run_dir(spark, "near-duplicates")
    signed = reread(spark, signatures(documents, shingle_words), f"{path}/signatures")
    classes = signed.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("representative"))
    leaders = signed.join(classes.select(F.col("representative").alias("doc_id")).distinct(), "doc_id", "left_semi")
    banded = leaders.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest")).where("lowest < highest")
    meetings = banded.join(shared.drop("highest"), "band").select("doc_id", "lowest")
    coarse = connected_components(meetings, f"{path}/families")
    roots = coarse.select("component", "component").distinct()
    families = coarse.union(roots).toDF("doc_id", "family")
    parts = connected_components(family_links(documents, families, shingle_words, percent), f"{path}/components")
    found = signed.join(classes, "set_key", "left").join(parts.withColumnRenamed("node", "representative"), "representative", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "representative", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies in the corpus, on four-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle_words=4)

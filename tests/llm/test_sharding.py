"""Shards are balanced, whole and steady."""

import zlib
from collections import Counter

import pytest

from tablewright.llm.sharding import document_shards, shard_documents


def _shards(rows):
    slots = {}
    for row in rows:
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    return {shard: len(own) for shard, own in slots.items()}


def test_documents_of_the_corpus_are_dealt_evenly(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    placed = document_shards(spark, sf001).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in placed} == {i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()}
    assert len(placed) == len(texts)
    counts = _shards(placed)
    assert len(counts) == 8 and max(counts.values()) - min(counts.values()) <= 1
    assert {(r.law, r.grown_shard) for r in placed} == {("rows", None)}


def test_one_more_shard_moves_few_documents(spark):
    documents = spark.range(20_000).selectExpr("id AS doc_id", "'' AS text")
    before, after = ({r.doc_id: r.shard for r in shard_documents(documents, n, slack=0.1).collect()} for n in (8, 9))
    moved = sum(before[i] != after[i] for i in before)
    assert moved < 0.2 * len(before)  # a ninth has to move; dealing anew would move eight ninths


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_odd_documents_keep_a_place_each(spark, odd_documents, shards):
    placed = shard_documents(odd_documents, shards).collect()
    assert Counter(r.doc_id for r in placed) == Counter(r.doc_id for r in odd_documents.collect())
    counts = _shards(placed)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert shard_documents(odd_documents.limit(0), shards).count() == 0


def test_too_few_shards_are_refused(odd_documents):
    with pytest.raises(ValueError, match="at least 1 shard"):
        shard_documents(odd_documents, 0)

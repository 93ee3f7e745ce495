"""Phrases, counts and scores equal those of a plain search."""

import random
import re
from collections import Counter

import pytest

from tablewright.llm import collocations as module
from tablewright.llm.collocations import collocations, document_collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(rows, min_count, max_words, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *p) for n in range(1, max_words + 1) for p in zip(*(words[k:] for k in range(n)), strict=False))
    found, longer = {}, Counter()
    for (lang, *phrase), a in counts.items():
        if len(phrase) > 1 and a >= min_count:
            cuts = [(counts[lang, *phrase[:k]], counts[lang, *phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found[lang, *phrase] = (-score, -a, " ".join(phrase), a, l, r, totals[lang], score)
            for n in range(2, len(phrase)):
                for k in range(len(phrase) - n + 1):
                    longer[lang, *phrase[k : k + n]] = max(longer[lang, *phrase[k : k + n]], a)
    by_lang = {}
    for key, row in sorted(found.items(), key=lambda kv: (kv[1][:2], kv[1][2].encode())):
        if not longer[key] or 100 * longer[key] < 50 * row[3]:
            by_lang.setdefault(key[0], []).append(row[2:])
    return {(lang, k, *row) for lang, own in by_lang.items() for k, row in enumerate(own[:top], 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_phrases_of_the_corpus(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("lang", "text").collect()
    assert set(map(tuple, document_collocations(spark, f"{data_root}/{folder}").collect())) == _expected(rows, 10, 3, 2000)


def test_several_passes_and_longer_phrases(spark, monkeypatch):
    monkeypatch.setattr(module, "WORDS_A_PASS", 9)
    monkeypatch.setattr(module, "PHRASES_A_PASS", 20)
    monkeypatch.setattr(module, "PIECE_WORDS", 50)
    monkeypatch.setattr(module, "ROW_WORDS", 20)
    draw = random.Random(2)  # the texts are made up
    rows = [(draw.choice(["a", "b", None]), "".join(draw.choice("XxyZzé") + draw.choice("    \t .\n") for _ in range(60))) for _ in range(40)]
    documents = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS number", "'w' AS words")
    assert set(map(tuple, collocations(documents, 3, 4, 50).collect())) == _expected(rows, 3, 4, 50)


def test_odd_documents(spark, odd_documents):
    rows = [(r.lang, r.text) for r in odd_documents.collect()]
    assert set(map(tuple, collocations(odd_documents, 2).collect())) == _expected(rows, 2, 3, 2000)
    assert collocations(odd_documents.limit(0)).count() == 0

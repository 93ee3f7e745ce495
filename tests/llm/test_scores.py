"""Scores, filters and findings on small rows; all texts, hosts and credentials are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import language_model, quality, secrets, toxicity


def test_text_statistics_match_brute_force(spark, odd_documents):
    pick = random.Random(1)
    texts = [" ".join(pick.choices("ab c# d$ é The".split(), k=n)).replace("c# ", "c#\n") for n in range(0, 90, 3)]
    rows = list(enumerate(texts)) + [(r.doc_id, r.text) for r in odd_documents.collect() if r.doc_id in (1, 2, 3, 4)]
    found = quality.text_statistics(spark.createDataFrame([(k, t) for k, (_, t) in enumerate(rows)], "doc_id long, text string")).collect()
    for r in found:
        text = rows[r.doc_id][1] or ""
        words = text.encode().split()
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        twice = Counter(windows)
        covered = {p for k, w in enumerate(windows) if twice[w] > 1 for p in range(k, k + 5)}
        lines = [x for x in text.split("\n") if x.strip()]
        want = (len(words), sum(len(w.decode()) for w in words), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want


def test_order_of_rules_does_not_change_what_is_kept(odd_documents):
    rows = quality.text_statistics(odd_documents)
    names = list(quality.RULES)
    kept = [rows.where(~quality.rejected_by_cascade(quality.RULES, order)).count() for order in (names, names[::-1])]
    assert kept[0] == kept[1]
    found = {r.doc_id: r.kept for r in quality.judge_quality(odd_documents.where("doc_id IS NOT NULL")).collect()}
    assert found == {0: True, 1: False, 2: False, 3: False, 4: False, 5: True, 6: False}
    assert quality.judge_quality(odd_documents.limit(0)).count() == 0


def test_maximal_segments():
    assert toxicity.maximal_segments([(0, 4.0), (1, -5.0), (2, 3.0), (3, -3.0), (4, 1.0), (5, 2.0), (6, -2.0), (7, 2.0), (8, -2.0), (9, 1.0), (10, 5.0)], 11) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def test_toxic_words_and_forms_are_learnt(spark, odd_documents):
    pick = random.Random(3)
    plain = [f"plain{chr(97 + k)}" for k in range(26)]
    rows = []
    for i in range(600):
        words = pick.choices(plain, k=50)
        if toxic := i % 5 == 0:
            words[pick.randrange(50)] = "grubble" + pick.choice(["d", "s", "ing", "ish"])
        rows.append((i, " ".join(words), int(toxic)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.toxicity(documents, documents.where("doc_id % 2 = 0").select("doc_id", "toxic")).collect()
    assert {r.doc_id for r in scored if r.predicted} == {i for i, _, toxic in rows if toxic}
    odd = toxicity.toxicity(odd_documents, documents.select("doc_id", "toxic").limit(0)).collect()
    assert len(odd) == 10 and all(r.predicted == 0 for r in odd)


def test_rare_toxic_words_keep_their_weight_with_more_labels(spark):
    def weight(labels):
        rows = [("plain grubble" if k < 5 else "plain", int(k % 10 == 0 or k < 5)) for k in range(labels)]
        return toxicity.word_weights(spark.createDataFrame(rows, "text string, toxic int"))["grubble"]

    assert math.isclose(weight(500), weight(5000), rel_tol=0.05)


def test_known_secrets_and_random_runs(spark, odd_documents):
    text = "é token: Abc12345 and PASSWORD = 'x' AKIAABCDEFGHIJKL " + "0f" * 16 + " key Zx8Kq2Vn7Lp4Rt9Wm3Ys6Bd1Hf5 some-long-page-title-from-2024"
    found = secrets.secret_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    shown = {secrets.KINDS[s.kind]: text[s.start : s.end] for s in found.spans}
    assert shown["assign"] == "token: Abc12345" and shown["access"] == "AKIAABCDEFGHIJKL" and shown["hex"] == "0f" * 16
    assert shown["random"] == "Zx8Kq2Vn7Lp4Rt9Wm3Ys6Bd1Hf5"
    assert secrets.secret_spans(odd_documents).where(F.size("spans") > 0).count() == 0
    assert secrets.secret_spans(odd_documents.limit(0)).count() == 0


def test_random_keys_behind_paths_and_titles(spark):
    # The keys are made up for the test.
    key, other = "Zx8Kq2Vn7Lp4Rt9Wm3Ys6Bd1Hf5", "q7-Rz2Lx9_Vb4Tn8Wc1Kd6Mh3Pf5Yg"
    texts = [f"https://example.org/my-app/{key}", f"see /our_files+more/{other}/list", f"/my-app/{'0f' * 16}/{key}", "/some-long/page-title/from-the-year/2024/by_someone"]
    rows = secrets.secret_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in rows}
    assert found == {0: [key], 1: [other], 2: ["0f" * 16, key], 3: []}


def test_language_model_beats_counts_on_held_out_texts(spark, odd_documents):
    pick = random.Random(6)
    tongues = [[f"{a}{b}" for b in "aeiou"] for a in "klmn"]
    rows = [(i, " ".join(pick.choices(tongues[i % 4], k=60))) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    scores = language_model.language_model_scores(documents.union(odd_documents.select("doc_id", "text")), documents.where("doc_id < 300")).collect()
    assert len(scores) == 410
    counts = Counter(w for i, t in rows if i < 300 for w in [*t.split(), ""])
    total = sum(counts.values()) + len(counts) + 1
    held_out = [r for r in scores if r.doc_id is not None and r.doc_id >= 300]
    for r in held_out:
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / total) for w in [*rows[r.doc_id][1].split(), ""]))
    assert sum(r.score for r in held_out) > 0.95 * sum(r.base_score for r in held_out)


def test_frequent_words_are_chosen_by_a_least_count(spark, monkeypatch):
    # Word k of 300 occurs in k of 300 texts; the last 100 words occur once.
    texts = [" ".join([*(f"w{k}" for k in range(i + 1, 301)), *([f"once{i}"] if i < 100 else [])]) for i in range(300)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    whole = {r.doc_id: r for r in language_model.language_model_scores(documents, documents).collect()}
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 120)
    counts = language_model.count_tokens(documents)
    vocabulary = language_model.gather_vocabulary(counts)
    words = vocabulary.frequent.to_pylist()
    assert language_model.OWN_CLASSES < len(words) == len(set(words)) <= 120
    assert set(words) == {r.word for r in counts.collect() if math.log10(r.n + 1) >= vocabulary.log_counts[1:].min() - 1e-9}
    for r in language_model.language_model_scores(documents, documents).collect():
        assert (r.n_tokens, r.n_known) == (whole[r.doc_id].n_tokens, whole[r.doc_id].n_known)
        assert (r.base_score, r.score) == pytest.approx((whole[r.doc_id].base_score, whole[r.doc_id].score), rel=1e-5)


def test_class_scores_of_any_size_and_sums_by_row():
    numbers = np.random.default_rng(2)
    rows = np.stack([numbers.integers(k * 20, k * 20 + 20, 500) for k in range(3)])
    for size in (1, 60):
        weights = numbers.normal(0, size, (61, 8)).astype(np.float32)
        exact = weights.astype(float)[rows].sum(axis=0) + weights[-1]
        exact -= np.logaddexp.reduce(exact, axis=1, keepdims=True)
        scores, _, sums = language_model.class_scores(weights, rows)
        assert np.allclose(scores - np.log(sums)[:, None], exact, atol=1e-3)
    values = numbers.normal(size=(500, 8))
    ids, sizes, sums = language_model.sums_by_row(np.concatenate([rows[0][:400], np.arange(100, 200)]), values)
    for k, i in enumerate(ids):
        same = np.flatnonzero(np.concatenate([rows[0][:400], np.arange(100, 200)]) == i)
        assert sizes[k] == len(same) and np.allclose(sums[k], values[same].sum(axis=0))

"""Near duplicates, repeated lines and contained items against brute force."""

import random
from collections import Counter

import pytest

from tablewright.llm import near_duplicates as near
from tablewright.llm.decontamination import contained_items
from tablewright.llm.line_dedup import drop_repeated_lines
from tablewright.llm.passages import drop_shared_passages


def _copies(seed=5):
    """Made-up texts: groups that lose more and more words of a common one, so that links form chains."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choices("abcdefgh", k=5))
    rows = []
    for group in range(12):
        words = [word() for _ in range(80)]
        for _ in range(10 + 30 * (group == 0)):
            rows.append((len(rows), " ".join(words)))
            if pick.random() < 0.8:
                words = [w if pick.random() > 0.03 else word() for w in words]
    return rows


def _components(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    part = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((part[i], part[j]))
                part = {k: low if p == high else p for k, p in part.items()}
    return part


@pytest.mark.parametrize("block", [512, 8])
def test_components_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK_MEMBERS", block)
    rows = _copies()
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=4).collect()
    want = _components(rows, 4, 80)
    assert {r.doc_id: r.component_id for r in found} == want
    assert all(r.kept == (r.doc_id == want[r.doc_id]) for r in found)


def test_near_duplicates_of_odd_rows(odd_documents):
    found = near.near_duplicates(odd_documents).collect()
    assert len(found) == 10
    assert {r.doc_id: (r.component_id, r.kept) for r in found} == {
        0: (0, True), 1: (1, True), 2: (2, True), 3: (3, True), 4: (4, True), 5: (0, False), 6: (6, True), None: (None, True)
    }
    assert near.near_duplicates(odd_documents.limit(0)).count() == 0


def test_lines_of_many_documents_go(spark):
    pick = random.Random(2)
    lines = [f"  Line {k}\t" for k in range(8)] + ["", "É", "é", "LINE 1"]
    rows = [(i, "\n".join(pick.choices(lines, k=pick.randint(1, 150)) if i % 3 else pick.choices(lines[6:], k=2))) for i in range(12)]
    key = lambda line: line.encode().strip().lower()
    seen = Counter(k for _, text in rows for k in {key(x) for x in text.split("\n")} if k)
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(documents, min_documents=8).collect()}
    for i, text in rows:
        kept = [x for x in text.split("\n") if seen[key(x)] < 8]
        assert found[i] == ("\n".join(kept), text.count("\n") + 1, text.count("\n") + 1 - len(kept))


def test_first_place_keeps_a_passage(spark):
    passage = " ".join(f"w{k}" for k in range(60))
    documents = spark.createDataFrame([(1, f"a\n{passage}\nb"), (2, f"a\n{passage}"), (3, "a")], "doc_id long, text string")
    found = drop_repeated_lines(documents, passage_documents=2, keep_first=True).collect()
    assert {r.doc_id: r.text for r in found} == {1: f"a\n{passage}\nb", 2: "a", 3: "a"}


def test_shared_passages_go_from_paragraphs_and_across_lines(spark, odd_documents):
    words = [f"w{k}" for k in range(59)]
    passage, broken = " ".join(words), "\n".join(" ".join(words[k : k + 12]).upper() for k in range(0, 59, 12))
    texts = [f"é one {passage} two", f"three\n{broken}\nfour", f"five {passage}", " ".join(words[:49]), f"{passage} six\n seven"]
    found = drop_shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {0: texts[0], 1: "three\nfour", 2: "five", 3: texts[3], 4: "six\n seven"}
    odd = drop_shared_passages(odd_documents)
    assert sorted(map(str, odd.collect())) == sorted(map(str, odd_documents.collect()))


def test_passages_leave_other_columns_alone(spark):
    passage = " ".join(f"w{k}" for k in range(55))
    rows = [(k, passage, "kept", [k], {"a": k}) for k in range(3)]
    documents = spark.createDataFrame(rows, "_of long, text string, _key string, starts array<long>, row map<string,long>")
    documents = documents.withColumn("doc_id", documents["_of"])
    found = {r.doc_id: r for r in drop_shared_passages(documents).collect()}
    assert {k: r.text for k, r in found.items()} == {0: passage, 1: "", 2: ""}
    assert all((r._of, r._key, r.starts, r.row) == (k, "kept", [k], {"a": k}) for k, r in found.items())
    assert drop_shared_passages(documents.limit(0)).count() == 0


def test_lines_of_odd_rows(odd_documents):
    found = drop_repeated_lines(odd_documents, min_documents=3)
    assert found.count() == 10 and drop_repeated_lines(odd_documents.limit(0)).count() == 0
    texts = Counter((r.doc_id, r.text) for r in found.collect())
    assert texts[(5, "")] == 2 and texts[(None, "")] == 2 and texts[(0, "")] == 1


def test_items_are_found_inside_long_documents(spark, odd_documents):
    pick = random.Random(4)
    words = lambda n: [f"w{pick.randrange(5000)}" for _ in range(n)]
    items = [(k, words(10 + 3 * k)) for k in range(12)]
    rows = []
    for k, item in items:
        spoilt = list(item)
        spoilt[len(item) // 2] = "other"
        for inside in (item, spoilt, item[: len(item) // 2]):
            rows.append((len(rows), words(2000) + [w.upper() + "," for w in inside] + words(500)))
    shingles = lambda ws: {tuple(w.lower().strip(",") for w in ws[k : k + 5]) for k in range(len(ws) - 4)}
    want = {(i, k) for i, text in rows for k, item in items if 100 * len(shingles(item) & shingles(text)) >= 80 * len(shingles(item))}
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in items] + [(98, None), (99, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contained_items(documents, benchmark).collect()} == want and len(want) > 12
    assert contained_items(odd_documents, benchmark).count() == contained_items(odd_documents, benchmark.limit(0)).count() == 0

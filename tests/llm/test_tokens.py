"""Packing and token files give every id back."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablewright.llm.packing import non_negative_least_squares, pack_documents
from tablewright.llm.tokens import WordIds, default_tokenizer
from tablewright.llm.wavelet import WaveletMatrix, read_token_files, write_token_files


@pytest.fixture(scope="module")
def expected_ids():
    tokenizer = Tokenizer.from_buffer(default_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def _ids(data):
    return np.frombuffer(bytes(data), "<u4").tolist()


def test_pieces_hold_every_id_once(odd_documents, expected_ids):
    pieces = pack_documents(odd_documents, window=256).collect()
    rows = odd_documents.collect()
    assert sum(p.length for p in pieces) == sum(len(expected_ids(r.text)) for r in rows)
    assert all(len(_ids(p.ids)) == p.length for p in pieces)
    for row in rows:
        if row.doc_id in (0, 1, 2, 3, 4, 6):
            own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.start)
            assert [i for p in own for i in _ids(p.ids)] == expected_ids(row.text)
    by_sequence = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert by_sequence.get(p.sequence_id, 0) == p.offset
        by_sequence[p.sequence_id] = p.offset + p.length
    assert max(by_sequence.values()) <= 256


def test_sequences_are_nearly_full(spark):
    # Texts are made up for the test.
    lengths = np.random.default_rng(3).integers(1, 300, 4000)
    documents = spark.createDataFrame([(i, "word " * int(n)) for i, n in enumerate(lengths)], "doc_id long, text string").coalesce(1)
    pieces = pack_documents(documents, window=256).collect()
    assert sum(p.length for p in pieces) / (256 * len({p.sequence_id for p in pieces})) > 0.97


def test_a_task_packs_with_one_python_worker(odd_documents, capsys):
    pack_documents(odd_documents).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_least_squares_is_exact_where_a_solution_exists():
    matrix = np.array([[2.0, 1, 0], [0, 1, 1], [0, 0, 3]])
    assert non_negative_least_squares(matrix, matrix @ [3, 0, 5]) == pytest.approx([3, 0, 5])


def test_wavelet_matrix_answers_like_a_list():
    values = np.random.default_rng(1).integers(0, 40, 2000)
    matrix = WaveletMatrix(len(values), *WaveletMatrix.build(values))
    assert (matrix.decode() == values).all()
    assert [matrix.access(i) for i in range(0, 2000, 37)] == values[::37].tolist()
    for value in (0, 7, 39, 64):
        places = np.flatnonzero(values == value)
        assert matrix.count(value, 100, 1500) == ((places >= 100) & (places < 1500)).sum()
        assert [matrix.locate(value, k) for k in range(len(places))] == places.tolist()


def test_token_files_return_every_document_in_order(spark, odd_documents, expected_ids, tmp_path):
    write_token_files(odd_documents, str(tmp_path / "files"), shard_tokens=50)
    found = read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 0, 1, 2, 3, 4, 5, 5, 6]
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    assert all(_ids(r.ids) == expected_ids(texts[r.doc_id]) for r in found if r.doc_id is not None)


def test_empty_table(spark, odd_documents, tmp_path):
    none = odd_documents.limit(0)
    write_token_files(none, str(tmp_path / "files"))
    assert pack_documents(none).count() == read_token_files(spark, str(tmp_path / "files")).count() == 0


def test_texts_are_encoded_together_with_one_look_up_for_each_word(expected_ids):
    class Counted(WordIds):
        asked = 0

        def __getitem__(self, word):
            self.asked += 1
            return super().__getitem__(word)

    # Texts are made up for the test, with special tokens and letters that the tokenizer changes.
    pick = random.Random(4)
    letters = [*"abcXYZéÉßÿŸçíÍ÷×,.;:'<>|-_ \t\n\x0b\r\x1c\x85\xa0 012한국Ωσς", "<|endoftext|>"]
    texts = [None, "", " One, two. Three\x0b", *("".join(pick.choices(letters, k=pick.randrange(40))) for _ in range(2000))]
    column = pa.array([t if t is None else t.encode() for t in texts], pa.binary())
    word_ids = Counted(default_tokenizer())
    assert [_ids(x) for x in word_ids.encode(column).to_pylist()] == [expected_ids(t) for t in texts]
    assert [_ids(x) for x in word_ids.encode(column.slice(1, 5)).to_pylist()] == [expected_ids(t) for t in texts[1:6]]
    word_ids.asked = 0
    word_ids.encode(pa.array([b"one two, three. " * 1000] * 3))
    assert word_ids.asked < 20

"""Token ids of whole texts by a published tokenizer file.

The tokenizer works on each stretch between white space by itself. So every distinct word goes through
the tokenizers library once per Python worker, and the ids of a text are put together from its words.
"""

from __future__ import annotations

import codecs
import itertools
import os
import re
import string
import sys
import types
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.shingles import split_texts

#: The id appended to each document.
END_ID = 1
BYTES_PER_ID = 4
#: Words whose ids a Python worker remembers (about 150 bytes each); it starts anew beyond them, which
#: changes no result.
REMEMBERED_WORDS = 400_000
#: Texts whose distinct words are looked up together.
TEXTS_AT_ONCE = 2000

#: ASCII punctuation, which the tokenizer always separates from a Latin word before it. "<" may begin a special
#: token and "'" a contraction, so words with these are left whole.
_MARKS = string.punctuation.replace("<", "").replace("'", "").encode()
_LATIN_WORD = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")

#: A single mark between a letter and white space: words are met more often without it.
_LAST_MARK = r"([a-z])([,.])([\t-\r ])"


def _byte_letters() -> str:
    """How byte-level tokenizers spell each byte: by the character with its number if that is visible, else by
    the next free one from 256."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = itertools.count(256)
    return "".join(chr(b if b in visible else next(free)) for b in range(256))


def default_tokenizer() -> bytes:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        return file.read()


class WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit integers, looked up in the tokenizer on first use."""

    def __init__(self, tokenizer: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self._model, self._letters = self.tokenizer.model, _byte_letters()
        self._start_anew()

    def _start_anew(self) -> None:
        self.clear()
        self[b""] = END_ID.to_bytes(BYTES_PER_ID, "little")  # the end of a text

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self._start_anew()
        letters = word.rstrip(_MARKS)
        if not letters.isalpha() and not _LATIN_WORD.fullmatch(letters):
            ids = array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        elif len(letters) < len(word):
            ids = self[letters] + self[word[len(letters) :]]
        else:  # normalising and splitting would only change the case
            lower = letters.lower() if letters.isascii() else letters.decode().lower().encode()
            spelt, _ = codecs.charmap_decode(lower, "strict", self._letters)
            ids = array("I", [token.id for token in self._model.tokenize(spelt)]).tobytes()
        self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of whole texts (binary), each with the end id; a null text is empty."""
        lower = pc.ascii_lower(texts.view(pa.string())).view(pa.binary())
        apart = pc.replace_substring_regex(lower, _LAST_MARK, r"\1 \2\3")
        # A special token is told apart by its letters' case.
        words, starts = split_texts(pc.if_else(pc.match_substring(texts, "<|"), texts, apart))
        ids = pa.array(map(self.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)), pa.binary()).take(words.indices)
        # The ids of all words lie one after another, so a text's ids are a longer stretch of the same bytes.
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, np.int32, len(ids) + 1)[starts]
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), data])


def worker_word_ids(tokenizer: bytes) -> WordIds:
    """The word ids that this Python worker has gathered in earlier tasks with the same tokenizer."""
    memory = sys.modules.setdefault("tablewright_worker_memory", types.ModuleType("tablewright_worker_memory"))
    if getattr(memory, "tokenizer", None) != tokenizer:
        memory.tokenizer, memory.word_ids = tokenizer, WordIds(tokenizer)
    return memory.word_ids


def encode_documents(batches: Iterator[pa.RecordBatch], tokenizer: bytes) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and ``ids`` (binary) of the documents that a task reads, given as ``doc_id`` and ``text`` (binary).
    A null text counts as empty: just the end id."""
    word_ids = worker_word_ids(tokenizer)
    for whole in batches:
        for batch in (whole.slice(k, TEXTS_AT_ONCE) for k in range(0, whole.num_rows, TEXTS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([batch.column(0), word_ids.encode(batch.column(1))], ["doc_id", "ids"])

"""Word and shingle hashes of whole texts, as numpy arrays inside Python tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Words remembered per Python worker; the memory starts anew beyond it, which changes no result.
REMEMBERED_WORDS = 150_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FINAL = np.uint64(0xBF58476D1CE4E5B9)


class WordHashes(dict):
    """64-bit hashes of words, computed on first use."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def split_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case; none for a null text."""
    return text.lower().split() if text else []


def split_texts(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words of many texts (binary) one after another, split at ASCII white space, with an empty word for the end of
    each text, and the place where each text begins (and the last one ends). A null text is empty."""
    # Arrow's functions for ASCII take strings. They work on single bytes, so the texts need not be valid UTF-8.
    closed = pc.binary_join_element_wise(texts.view(pa.string()), "", " ", null_handling="replace", null_replacement="")
    words = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(closed))
    return words.values.view(pa.binary()).dictionary_encode(), words.offsets.to_numpy()


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _FINAL
    return values ^ (values >> np.uint64(29))


def shingle_hashes(words: list[bytes], hashes: WordHashes, size: int) -> np.ndarray:
    """Hashes of the distinct ``size``-word shingles in ascending order. Fewer words count as one
    shingle; no words give an empty array."""
    if not words:
        return np.empty(0, np.uint64)
    of_word = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(size, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total = _mixed(total * _MIX + of_word[k : k + n])
    return np.unique(total)

"""The trie finds what a plain search finds."""

from collections import Counter

import numpy as np
import pytest

from tablewright.llm.double_array import PhraseTrie


@pytest.mark.parametrize("words", [3, 300, 90_000])
def test_counts_equal_a_plain_search(words):
    draw = np.random.default_rng(words)
    codes = np.append((words * draw.random(60_000) ** 4).astype(np.int64), 0)
    seen = Counter(p for n in (1, 2, 3) for p in zip(*(codes[k:].tolist() for k in range(n)), strict=False) if 0 not in p)
    kept = sorted(seen)[::3] + [(words + 5, 1)]
    trie = PhraseTrie(np.array([p + (0,) * (3 - len(p)) for p in kept]))
    found = {tuple(w for w in p if w): n for p, n in zip(trie.phrases.tolist(), trie.count(codes).tolist(), strict=True)}
    assert found == {p: seen[p] for p in kept}


def test_words_that_begin_no_phrase_are_passed_over():
    trie = PhraseTrie(np.array([[5, 2], [7, 0]]))
    assert trie.starts(np.array([2, 5, 2, 9, 7, 8, 5, 0]))[0].tolist() == [1, 4, 6]
    assert trie.count(np.array([2, 5, 2, 9, 7, 8, 5, 0])).tolist() == [1, 1]

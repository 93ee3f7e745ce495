"""Double-array tries over phrases of numbered words, built and walked with numpy.

A word's number is spelt in bytes, so a state has 256 children at most. Child c of a state lies at
``base[state] + c``, if ``check`` there names the state as its parent.
"""

from __future__ import annotations

import numpy as np

LETTERS = 256


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def _place(starts: np.ndarray, lengths: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, int]:
    """A base for every set of children, so that no two children meet, and the size that this takes.

    All sets of like size are tried at random places at once, large sets first; those that meet try again.
    """
    draw = np.random.default_rng(0)
    taken = np.zeros(len(letters) * 3 // 2 + 4 * LETTERS, bool)
    taken[0] = True  # the root
    claims = np.zeros(len(taken), np.int32)
    bases = np.zeros(len(starts), np.int64)
    for least in (65, 17, 5, 2, 1):
        waiting = np.flatnonzero((lengths >= least) & (bases == 0))
        while len(waiting):
            base = draw.integers(1, len(taken) - LETTERS, len(waiting))
            own = np.repeat(np.arange(len(waiting), dtype=np.int32), lengths[waiting])
            slots = base[own] + letters[_ranges(starts[waiting], lengths[waiting])]
            claims[slots] = own
            fits = np.logical_and.reduceat(~taken[slots] & (claims[slots] == own), np.cumsum(lengths[waiting]) - lengths[waiting])
            bases[waiting[fits]] = base[fits]
            taken[slots[fits[own]]] = True
            waiting = waiting[~fits]
            if fits.mean() < 0.05:
                taken, claims = (np.concatenate([a, np.zeros(len(a) // 4, a.dtype)]) for a in (taken, claims))
    return bases, len(taken)


class PhraseTrie:
    """Counts how often each of its phrases occurs in rows of word numbers, where 0 breaks phrases."""

    def __init__(self, phrases: np.ndarray):
        """``phrases``: a row of word numbers each, filled up with 0; none twice, and at least one."""
        self.phrases = phrases = phrases[np.lexsort(phrases.T[::-1])]
        self.letters = -(-int(phrases.max()).bit_length() // 8)
        spelt = np.stack([np.where(word > 0, self._letter(word, k), -1) for word in phrases.T for k in range(self.letters)])
        apart = np.zeros(len(phrases), bool)
        apart[0] = True
        node, nodes, parents, letters = np.zeros(len(phrases), np.int64), 1, [], []
        for column in spelt:
            apart[1:] |= column[1:] != column[:-1]
            new = apart & (column >= 0)
            parents.append(node[new])
            letters.append(column[new])
            node = np.where(column >= 0, nodes - 1 + np.cumsum(new), node)
            nodes += int(new.sum())
        parent, letter = np.concatenate(parents), np.concatenate(letters)
        order = np.argsort(parent, kind="stable")
        with_children, starts, lengths = np.unique(parent[order], return_index=True, return_counts=True)
        bases, size = _place(starts, lengths, letter[order])
        base_of = np.zeros(nodes, np.int64)
        base_of[with_children] = bases
        slot = np.concatenate([[0], base_of[parent] + letter])
        self.base, self.check, self.phrase = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        self.base[slot] = base_of
        self.check[slot[1:]] = slot[parent]
        self.phrase[slot[node]] = np.arange(len(phrases))
        # Its last place stands for all greater numbers.
        self.first = np.zeros(int(phrases[:, 0].max()) + 2, bool)
        self.first[phrases[:, 0]] = True

    @classmethod
    def of(cls, parts: dict) -> PhraseTrie:
        """A trie from what ``vars`` gives of one, which needs no class to be sent."""
        trie = cls.__new__(cls)
        vars(trie).update(parts)
        return trie

    def _letter(self, words: np.ndarray, k: int) -> np.ndarray:
        return words >> (8 * (self.letters - 1 - k)) & (LETTERS - 1)

    def advance(self, codes: np.ndarray, at: np.ndarray, states: np.ndarray, word: int) -> tuple[np.ndarray, np.ndarray]:
        """Move all ``states`` over the word that stands ``word`` places after their positions ``at``. Returns
        the positions and states that go on."""
        read = codes[at + word]
        at, states, read = at[read > 0], states[read > 0], read[read > 0]
        for k in range(self.letters):
            following = self.base[states] + self._letter(read, k)
            on = self.check[following] == states
            at, states, read = at[on], following[on], read[on]
        return at, states

    def starts(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of words that begin a phrase, and the root as the state of each. A trie of few phrases so
        passes over most of a text at once."""
        at = np.flatnonzero(self.first.take(codes, mode="clip"))
        return at, np.zeros(len(at), np.int64)

    def occurrences(self, codes: np.ndarray) -> np.ndarray:
        """The number of the phrase for each of its occurrences; ``codes`` ends with 0."""
        found = []
        at, states = self.starts(codes)
        for word in range(self.phrases.shape[1]):
            at, states = self.advance(codes, at, states, word)
            accepted = self.phrase[states]
            found.append(accepted[accepted >= 0])
        return np.concatenate(found)

    def count(self, codes: np.ndarray) -> np.ndarray:
        """Occurrences of each phrase; ``codes`` ends with 0."""
        return np.bincount(self.occurrences(codes), minlength=len(self.phrases))

"""A trie in two arrays, which many positions of a text walk at once."""

from __future__ import annotations

import numpy as np

ROOT = 1


class DoubleArrayTrie:
    """Phrases of equal length, given as rows of symbols.

    From state ``s``, code ``c`` leads to ``base[s] + c`` if that slot's
    ``check`` is ``s``. A base can be below 0; no slot is. State 0 leads nowhere. ``row[s]`` is the phrase that
    ends in state ``s``, or -1.
    """

    def __init__(self, phrases: np.ndarray):
        self.length = phrases.shape[1]
        self.alphabet = np.unique(phrases)
        codes = np.searchsorted(self.alphabet, phrases) + 1
        order = np.lexsort(codes.T[::-1])
        codes = codes[order]
        size = phrases.size + 2 * len(self.alphabet) + 4
        self.base, self.check, used = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size, bool)
        used[: ROOT + 1] = True
        states, lowest = np.full(len(codes), ROOT), ROOT + 1
        for depth in range(self.length):
            new = np.ones(len(codes), bool)
            new[1:] = (states[1:] != states[:-1]) | (codes[1:, depth] != codes[:-1, depth])
            firsts = np.flatnonzero(new)
            parents, letters = states[firsts], codes[firsts, depth]
            cuts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
            children = np.empty(len(firsts), np.int64)
            for start, end in zip(cuts, np.append(cuts[1:], len(firsts))):
                while used[lowest]:
                    lowest += 1
                base = self._free_base(used, letters[start:end], lowest)
                slots = base + letters[start:end]
                if slots[-1] + len(self.alphabet) + 2 > len(used):
                    grown = len(used) + slots[-1] + len(self.alphabet) + 2
                    self.base, self.check, used = (np.resize(a, grown) * (np.arange(grown) < len(a)) for a in (self.base, self.check, used))
                self.base[parents[start]], self.check[slots], used[slots] = base, parents[start], True
                children[start:end] = slots
            states = children[np.cumsum(new) - 1]
        self.row = np.full(len(self.base), -1)
        self.row[states] = order

    @staticmethod
    def _free_base(used: np.ndarray, letters: np.ndarray, lowest: int) -> int:
        """The smallest base for which the slots of all ``letters`` are free, the first at ``lowest`` or later."""
        start = lowest - int(letters[0])
        if len(letters) == 1:
            return start
        while True:
            slots = np.arange(start, start + 256)[:, None] + letters
            free = ~(used[np.minimum(slots, len(used) - 1)] & (slots < len(used))).any(axis=1)
            if free.any():
                return start + int(free.argmax())
            start += 256

    def codes_of(self, symbols: np.ndarray) -> np.ndarray:
        """The trie's code for each symbol, 0 for those that it does not hold."""
        at = np.minimum(np.searchsorted(self.alphabet, symbols), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == symbols, at + 1, 0)

    def phrases_at(self, symbols: np.ndarray) -> np.ndarray:
        """For each position, the phrase that starts there, or -1; all positions take each step together."""
        codes = self.codes_of(symbols)
        found = np.full(len(symbols), -1)
        at, states = np.arange(max(0, len(symbols) - self.length + 1)), ROOT
        for depth in range(self.length):
            code = codes[at + depth]
            after = np.where(code > 0, self.base[states] + code, 0)
            alive = (after > 0) & (self.check[after] == states)
            at, states = at[alive], after[alive]
        found[at] = self.row[states]
        return found

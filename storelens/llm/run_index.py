"""A run-length index of short texts: where do their strings occur first?

The Burrows-Wheeler transform lists the byte before each suffix, in the order
of the suffixes.  Equal strings mostly follow equal bytes, so in repetitive text
it consists of long runs.  Only the runs
are kept: where each begins, and where its bytes stand among the sorted
suffixes.  The first document of a string is also kept for runs of rows alone.
"""

from __future__ import annotations

import numpy as np

#: Letters of nine bits that fit one number.
PACKED = 7


class RunIndex:
    """An index of ``texts``, the i-th of which is in document ``docs[i]``, for
    strings of ``length`` bytes (over seven)."""

    def __init__(self, texts: list[bytes], docs: np.ndarray, length: int):
        self.docs, self.length = docs, length
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(self.sizes + 1) - 1
        # A text's end is 0, below all bytes.
        letters = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int64) + 1
        letters[ends] = 0
        owner = np.repeat(np.arange(len(texts)), self.sizes + 1)
        order, strings = self._sort(letters, ends[owner] - np.arange(len(letters)))

        before = letters[order - 1]
        self.run_rows = np.flatnonzero(np.diff(before, prepend=-1))
        run_sizes = np.diff(self.run_rows, append=len(before))
        by_letter = np.argsort(before[self.run_rows], kind="stable")
        self.run_lands = np.empty_like(self.run_rows)
        self.run_lands[by_letter] = np.cumsum(run_sizes[by_letter]) - run_sizes[by_letter]

        heads = np.flatnonzero(np.diff(strings[order], prepend=-1))
        least = np.minimum.reduceat(docs[owner[order]], heads) if len(heads) else docs[:0]
        fresh = np.append(True, least[1:] != least[:-1])[:len(least)]
        self.first_rows, self.firsts = heads[fresh], least[fresh]

    def _sort(self, letters: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The order of all suffixes, equal ones by text, and a number for each
        one's first ``length`` letters; ``left`` is the way to the text's end.

        A suffix's rank is the first place of those that begin alike.  Each round
        only sorts suffixes that are longer than what was compared and not alone.
        """
        count = len(letters)
        packed, padded = np.zeros_like(letters), np.append(letters, np.zeros(PACKED, np.int64))
        for i in range(PACKED):
            packed = packed << 9 | np.where(left >= i, padded[i:i + count], 0)
        rank, span, strings = np.zeros_like(letters), PACKED, None
        self._split(rank, np.arange(count), packed)
        while True:
            if span == self.length:
                strings = rank.copy()
            alike = np.flatnonzero((left >= span) & (np.bincount(rank, minlength=count)[rank] > 1))
            if strings is not None and not len(alike):
                return np.argsort(rank, kind="stable"), strings
            step = min(span, self.length - span) if strings is None else span
            self._split(rank, alike, rank[alike] * count + rank[alike + step])
            span += step

    @staticmethod
    def _split(rank: np.ndarray, some: np.ndarray, keys: np.ndarray) -> None:
        """Rank ``some`` suffixes, which make up whole ranks, by ``keys`` within them."""
        order = np.argsort(keys)
        some, keys = some[order], keys[order]
        old, places = rank[some], np.arange(len(some))
        first, before = (np.maximum.accumulate(np.where(np.diff(x, prepend=x[:1]) != 0, places, 0)) for x in (keys, old))
        rank[some] = old + first - before

    def repeated(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """``(text, start)`` of each string in the first ``count`` texts that a
        smaller document has too, in order.

        All texts are matched at once, from their ends: a step leads from the
        row of a suffix to that of the suffix one byte longer.
        """
        text, row, found = np.arange(count), np.arange(count), []
        for matched in range(1, int(self.sizes[:count].max(initial=0)) + 1):
            longer = self.sizes[text] >= matched
            text, row = text[longer], row[longer]
            run = np.searchsorted(self.run_rows, row, side="right") - 1
            row = self.run_lands[run] + row - self.run_rows[run]
            if matched >= self.length:
                first = self.firsts[np.searchsorted(self.first_rows, row, side="right") - 1]
                late = text[first < self.docs[text]]
                found.append((late, self.sizes[late] - matched))
        texts, starts = (np.concatenate(x) if found else np.empty(0, np.int64) for x in (list(zip(*found)) or ((), ())))
        order = np.lexsort((starts, texts))
        return texts[order], starts[order]

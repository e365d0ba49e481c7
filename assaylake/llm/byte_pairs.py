"""Byte-pair merging of many words at once with numpy, under the merges of a vocabulary file."""

from __future__ import annotations

from typing import Any

import numpy as np

_NO_RANK = np.int32(2**31 - 1)
#: English endings that are pre-tokens of their own after a word, by their length after the apostrophe.
ENDINGS = {1: ("s", "t", "m", "d"), 2: ("re", "ve", "ll")}


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints, else the next free one from 256."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in prints else chr(next(others)) for b in range(256)]


def part_endings(codes: np.ndarray, begins: np.ndarray, edge: np.ndarray) -> None:
    """Where an apostrophe begins a pre-token and an English ending follows, let the two be one pre-token.

    Changes ``begins``, which like ``edge`` (places that no pre-token reaches across) is at least three longer
    than ``codes``.
    """
    marks = np.flatnonzero((codes == ord("'")) & begins[: len(codes)])
    for length, endings in ENDINGS.items():
        for ending in endings:
            found = marks[marks + length < len(codes)]
            for k, char in enumerate(ending, 1):
                found = found[(codes[found + k] == ord(char)) & ~edge[found + k]]
            begins[found + 1] = False
            begins[found + 1 + length] = True


class BytePairs:
    """The merges of a byte-level vocabulary, given as the ``model`` part of its file."""

    def __init__(self, model: dict[str, Any]) -> None:
        vocabulary, letters, end = model["vocab"], byte_letters(), model.get("end_of_word_suffix") or ""
        self.symbol_of_byte = np.array([vocabulary[c] for c in letters], np.int64)
        self.symbol_at_end = np.array([vocabulary[c + end] for c in letters], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        sides = np.array([[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in pairs], np.int64).reshape(-1, 3)
        self.size = max(vocabulary.values()) + 1
        keys = sides[:, 0] * self.size + sides[:, 1]
        order = np.argsort(keys)
        # A last key that no pair has stands for those beyond all others.
        self.pair_keys, self.pair_ranks = np.append(keys[order], -1), np.append(order.astype(np.int32), _NO_RANK)
        self.merged = sides[:, 2]
        # Ranks of all pairs of bytes, within a word and at its end, by which every merge begins.
        left = np.repeat(self.symbol_of_byte, 256)
        self.first_ranks = np.stack([self._ranks(left, np.tile(right, 256)).reshape(256, 256) for right in (self.symbol_of_byte, self.symbol_at_end)])
        # No merge spans two bytes that stand side by side in no token.
        byte_of = {c: b for b, c in enumerate(letters)}
        self.meet = np.zeros((256, 256), bool)
        for token in vocabulary:
            spelled = [byte_of[c] for c in (token.removesuffix(end) if end else token) if c in byte_of]
            self.meet[spelled[:-1], spelled[1:]] = True

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.searchsorted(self.pair_keys[:-1], keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NO_RANK)

    def merge(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols that are left of each run of bytes in ``data``, all in a row, and their number per run.

        All runs lie in one flat array. In each step every run merges the pair that its vocabulary learned
        first, wherever it occurs, all runs at the same time; those without a pair are done and leave.
        """
        owner = np.repeat(np.arange(len(start)), length)
        place = np.arange(len(owner))
        raw = data[place + np.repeat(start - (np.cumsum(length) - length), length)]
        left_over = np.full(len(raw), -1, np.int64)
        last = np.append(owner[1:] != owner[:-1], True)[: len(raw)]
        symbols = np.where(last, self.symbol_at_end[raw], self.symbol_of_byte[raw])
        ends = last.copy()
        ends[:-1] |= ~self.meet[raw[:-1], raw[1:]]
        ranks = np.full(len(raw), _NO_RANK)
        ranks[:-1] = np.where(ends[:-1], _NO_RANK, self.first_ranks[last[1:].view(np.uint8), raw[:-1], raw[1:]])
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], ends[:-1]]))
            count = np.diff(first, append=len(symbols))
            lowest = np.minimum.reduceat(ranks, first)
            done = lowest == _NO_RANK
            if done.any():
                stay = np.repeat(~done, count)
                left_over[place[~stay]] = symbols[~stay]
                symbols, ranks, ends, place = symbols[stay], ranks[stay], ends[stay], place[stay]
                lowest, count = lowest[~done], count[~done]
                if not len(symbols):
                    break
            hits = np.flatnonzero(ranks == np.repeat(lowest, count))
            # Of overlapping pairs, as in a run of one letter, every other one merges, from the left.
            fresh = np.diff(hits, prepend=-2) != 1
            nth = np.arange(len(hits))
            hits = hits[(nth - np.maximum.accumulate(np.where(fresh, nth, 0))) % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            ends[hits] = ends[hits + 1]
            stay = np.ones(len(symbols), bool)
            stay[hits + 1] = False
            now = hits - np.arange(len(hits))
            symbols, ranks, ends, place = symbols[stay], ranks[stay], ends[stay], place[stay]
            changed = np.concatenate([now, now[now > 0] - 1])
            ranks[changed] = _NO_RANK
            changed = changed[~ends[changed]]
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        kept = left_over >= 0
        return left_over[kept], np.bincount(owner[kept], minlength=len(start))

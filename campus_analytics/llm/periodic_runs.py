"""Stretches of words that repeat with a fixed period, found by internal pattern matching.

1. Every word of a run stands in a short group of words that comes again in the same text. Only stretches of such
   words are searched; most texts have none.
2. A suffix array orders the stretches' suffixes. The occurrences of a block of words are a range of it, and a wavelet
   tree over the array finds the next occurrence from any position on.
3. Blocks of 1, 2, 4, ... words on a fixed grid ask for their occurrences in the neighbouring window. A run of period q
   holds a whole block of more than q / 2 and at most q words, and its copy q words further on. Up to two
   occurrences in the window are candidates themselves. More of them form a progression: the block has a short period of
   its own, and the distance between the ends of the two stretches with that period is the only candidate.
4. A candidate is extended both ways as far as the words agree.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from campus_analytics.llm.blocks import TextBlock, map_batches, mix, prefix_hashes, span_hashes, text_blocks

RUN = StructType([StructField(c, LongType()) for c in ("start", "length", "period")])


class WaveletTree:
    """Finds the next larger value within any range of an array of numbers below its length."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(len(values).bit_length())):
            one = (values >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(~one, dtype=np.int64)])))
            values = np.concatenate([values[~one], values[one]])

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Smallest value of at least ``least`` at the places from ``low`` to before ``high``, or -1."""
        a, b, smaller = low, high, np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            left, right, one = zeros[a], zeros[b], (least >> bit & 1).astype(bool)
            smaller += np.where(one, right - left, 0)
            a, b = np.where(one, a - left + zeros[-1], left), np.where(one, b - right + zeros[-1], right)
        a, b, rest, value = low, high, smaller, np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            left, right = zeros[a], zeros[b]
            one = rest >= right - left
            rest, value = np.where(one, rest - right + left, rest), value | one.astype(np.int64) << bit
            a, b = np.where(one, a - left + zeros[-1], left), np.where(one, b - right + zeros[-1], right)
        return np.where(smaller < high - low, value, -1)


class _Stretches:
    """Words of separate stretches, one after the other; ``begin`` and ``end`` hold each word's stretch."""

    def __init__(self, words: np.ndarray, begin: np.ndarray, end: np.ndarray):
        self.begin, self.end = begin, end
        #: Names of the groups of 1, 2, 4, ... words from each position on, in the order of their contents.
        self.names = [np.unique(words, return_inverse=True)[1] + 1]
        while 2 << len(self.names) - 1 <= (end - begin).max():
            last, width = self.names[-1], 1 << len(self.names) - 1
            following = np.concatenate([last[width:], np.zeros(min(width, len(last)), np.int64)])
            self.names.append(np.unique(last * (last.max() + 1) + following, return_inverse=True)[1] + 1)
        self.suffixes = np.argsort(self.names[-1], kind="stable")
        self.tree = WaveletTree(self.suffixes)

    def agree(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words agree before ``a`` and ``b``, and from them on, within the stretch; ``a`` is less than ``b``."""
        back, on = np.zeros((2, len(a)), np.int64)
        for level in reversed(range(len(self.names))):
            names, width = self.names[level], 1 << level
            fits = b + on + width <= self.end[a]
            on += width * (fits & (names[np.where(fits, a + on, 0)] == names[np.where(fits, b + on, 0)]))
            fits = a - back - width >= self.begin[a]
            back += width * (fits & (names[np.where(fits, a - back - width, 0)] == names[np.where(fits, b - back - width, 0)]))
        return back, on

    def candidates(self, level: int, least: bool) -> tuple[np.ndarray, np.ndarray]:
        """Positions and possible periods found by blocks of ``2**level`` words; ``least`` also finds shorter periods."""
        width, names = 1 << level, self.names[level]
        block = np.arange(0, len(names), width)
        block = block[block + 2 * width <= self.end[block]]
        ordered = names[self.suffixes]
        low, high = (np.searchsorted(ordered, names[block], side) for side in ("left", "right"))
        block, low, high = (x[high > low + 1] for x in (block, low, high))

        def following(start: np.ndarray) -> np.ndarray:
            found = self.tree.successor(low, high, start)
            return np.where((found >= 0) & (found < block + 2 * width) & (found + width <= self.end[block]), found, -1)

        at, period = [], []

        def add(found: np.ndarray, periods: np.ndarray) -> None:
            at.append(block[found])
            period.append(periods[found])

        if least:
            near = following(block + 1)
            add((near >= 0) & (near <= block + width), near - block)
        first = following(block + width)
        block, low, high, first = (x[first >= 0] for x in (block, low, high, first))
        second = following(first + 1)
        add(first >= 0, first - block)
        add(second >= 0, second - block)
        block, low, high, first, second = (x[second >= 0] for x in (block, low, high, first, second))
        many = following(second + 1) >= 0
        block, first, second = (x[many] for x in (block, first, second))
        if len(block):
            (back, on), (other_back, other_on) = self.agree(block, block + second - first), self.agree(first, second)
            for distance in (first - other_back - block + back, first + other_on - block - on):
                add((distance >= width) & (distance < 2 * width) & (block + distance + width <= self.end[block]), distance)
        return np.concatenate(at), np.concatenate(period)


def find_runs(words: np.ndarray, row: np.ndarray, least: int = 24) -> np.ndarray:
    """Runs in texts given as one hash per word and the ascending number of the word's text.

    Returns columns first word, length and period, by first word and period. A run has at least ``least`` words and
    three periods; no neighbouring word of its text extends it.
    """
    level = ((least + 1) // 3).bit_length() - 1
    width, groups = 1 << level, mix(words)
    for k in range(level):
        groups = mix(groups[: -(1 << k)] * np.uint64(0x9E3779B97F4A7C15) + groups[1 << k :])
    none = np.empty((0, 3), np.int64)
    if len(words) < least:
        return none
    place = np.flatnonzero(row[: len(groups)] == row[width - 1 :])
    keys = mix(groups[place] + row[place].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = place[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]]
    # Words inside such groups, and where a stretch or a text ends.
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + width, -1)
    kept = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(kept) > 1) | (np.diff(row[kept]) > 0)])) if len(kept) else kept
    length = np.diff(np.concatenate([starts, [len(kept)]]))
    enough = np.repeat(length >= least, length)
    kept, length = kept[enough], length[length >= least]
    if not len(kept):
        return none
    ends = np.cumsum(length)
    stretches = _Stretches(words[kept], np.repeat(ends - length, length), np.repeat(ends, length))
    at, period = map(np.concatenate, zip(*(stretches.candidates(k, k == level) for k in range(level, len(stretches.names)))))
    back, on = stretches.agree(at, at + period)
    start, length = at - back, back + period + on
    runs = np.stack([start, length, period], axis=1)[length >= np.maximum(least, 3 * period)]
    # One stretch can be found with multiples of its period: the least one counts.
    runs = np.unique(runs, axis=0)
    runs = runs[np.concatenate([[True], (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)])] if len(runs) else runs
    runs[:, 0] = kept[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(text: bytes, runs: np.ndarray) -> bytes:
    words = text.split()
    if len(runs):
        dropped = np.zeros(len(words) + 1, np.int64)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
        words = compress(words, (np.cumsum(dropped) == 0).tolist())
    return b" ".join(words)


def _runs_of_block(block: TextBlock, least: int) -> list[np.ndarray]:
    """Runs of each text, counted in its own words."""
    starts, ends, row = block.words()
    runs = find_runs(span_hashes(prefix_hashes(block.data), starts, ends), row, least)
    first = np.searchsorted(row, np.arange(len(block)))
    owner = row[runs[:, 0]]
    runs[:, 0] -= first[owner]
    return np.split(runs, np.searchsorted(owner, np.arange(1, len(block))))


def collapse_runs(docs: DataFrame, text: str = "text", least: int = 24, columns: list[str] | None = None) -> DataFrame:
    """Add each text's ``runs`` and the text with one period left of each, ``collapsed``.

    Words are runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return. A run
    is a stretch of at least ``least`` consecutive words and three periods that no neighbouring word extends;
    ``period`` is the smallest one. ``runs`` lists ``start`` (counted from word 0), ``length`` and ``period``, by start and
    period. ``collapsed`` leaves out every word that a run contains after its first period, and joins the others by
    one space. A null text counts as empty: no runs, and an empty result. ``columns`` names the input columns to return
    (all by default); added columns replace those of their names.
    """
    def step(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        runs, collapsed = [], []
        for _, block in text_blocks(batch.column(batch.schema.get_field_index(text))):
            found = _runs_of_block(block, least)
            parts = np.concatenate(found).T
            runs.append(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in parts], list(RUN.names))))
            left = pa.array([_collapse(t, r) for t, r in zip(block.texts(), found)], pa.binary())
            collapsed.append(pa.Array.from_buffers(pa.string(), len(left), left.buffers()))
        return {"runs": pa.concat_arrays(runs), "collapsed": pa.concat_arrays(collapsed)}

    return map_batches(docs, step, [StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())], columns)

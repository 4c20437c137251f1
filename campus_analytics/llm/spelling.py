"""Spelling variants: words that differ by one letter, and the far more frequent word that each stands for.

Every word's neighbours by one deleted or replaced letter are generated as hashes and looked up in a Bloom filter per
word length, in blocks of 64 bits. Only the hits, a few per word, are spelled out and shuffled to an exact join with the
vocabulary, which drops the false ones. An inserted letter is a deleted one seen from the other word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from campus_analytics.llm.blocks import mix, text_blocks
from campus_analytics.session import run_location
from campus_analytics.sources.sinks import write_and_read

#: Letters of words; of these, only A-Z are lower-cased.
LETTERS = "".join(map(chr, [*range(0x61, 0x7B), *range(0xC0, 0x100)]))
#: Largest size of all filters together. Fuller filters let more false candidates through to the join, no result changes.
FILTER_BYTES = 64 << 20
#: Longer words share the filter of this length.
LONGEST = 63
#: Filters travel in rows of so many blocks; hashes of neighbours are made so many at a time.
_ROW_BLOCKS, _AT_ONCE = 1 << 15, 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def count_words(docs: DataFrame, text: str = "text", least: int = 7) -> DataFrame:
    """Words of at least ``least`` letters (``LETTERS`` and A-Z) in all texts, as ``word`` and ``n``; a null text has none."""
    letters = re.compile(f"[{LETTERS}]{{{least},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                found = Counter(letters.findall(b"\n".join(block.texts()).lower().decode(errors="replace")))
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.array([1] + [_BASE] * length, np.uint64), dtype=np.uint64)


def _by_length(words: pa.Array) -> Iterator[tuple[int, list[int], np.ndarray]]:
    """Words of equal length: the length, their places, and the hash codes of their letters, a row per word."""
    places: dict[int, list[int]] = {}
    texts = words.to_pylist()
    for k, word in enumerate(texts):
        places.setdefault(len(word), []).append(k)
    for length, rows in places.items():
        points = np.frombuffer("".join(texts[k] for k in rows).encode("utf-32-le"), np.uint32)
        yield length, rows, mix(points.astype(np.uint64)).reshape(len(rows), length)


class _Filters:
    """Where each length's filter lies among all blocks, and which block and bits stand for a hash."""

    def __init__(self, counts: dict[int, int]):
        wanted = {n: max(1, c // 2) for n, c in counts.items()}
        scale = min(1.0, FILTER_BYTES / 8 / max(1, sum(wanted.values())))
        self.places, self.size = {}, 0
        for n, c in sorted(wanted.items()):
            self.places[n] = self.size, max(1, int(c * scale))
            self.size += self.places[n][1]

    def find(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix(hashes + np.uint64(length))
        first, blocks = self.places[min(length, LONGEST)]
        bits = np.uint64(1) << (hashes & np.uint64(63))
        for shift in (6, 12, 18):
            bits |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
        return first + ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits


def _fill(words: DataFrame, filters: _Filters) -> np.ndarray:
    """The filters of all words, as blocks of 64 bits. Tasks fill a row of blocks each; ``FILTER_BYTES`` bounds the result."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, codes in _by_length(batch.column(0)):
                block, mask = filters.find(length, (codes * _powers(length)[:-1]).sum(axis=1, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array((block // _ROW_BLOCKS).astype(np.int32)), pa.array(block % _ROW_BLOCKS), pa.array(mask.view(np.int64))], ["row", "block", "mask"])

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            row, block, mask = (c.to_numpy() for c in batch.columns)
            for r in np.unique(row):
                np.bitwise_or.at(rows.setdefault(int(r), np.zeros(_ROW_BLOCKS, np.int64)), block[row == r], mask[row == r])
        yield pa.RecordBatch.from_arrays([pa.array(rows.keys(), pa.int32()), pa.array([r.tobytes() for r in rows.values()], pa.binary())], ["row", "blocks"])

    out = np.zeros(-(-filters.size // _ROW_BLOCKS) * _ROW_BLOCKS, np.uint64)
    filled = words.select("word").mapInArrow(bits, "row int, block long, mask long").repartition("row").mapInArrow(unite, "row int, blocks binary")
    for row, blocks in filled.toLocalIterator():
        out[row * _ROW_BLOCKS : (row + 1) * _ROW_BLOCKS] = np.frombuffer(blocks, np.uint64)
    return out


def _candidates(words: DataFrame, filters: _Filters, shared) -> DataFrame:
    """Pairs of a word and a possible neighbour that is shorter, or has a later letter of ``LETTERS`` in one place."""
    letters = mix(np.array([*map(ord, LETTERS)], np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            texts, counts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            out: list[tuple[str, str, int]] = []

            def known(length: int, hashes: np.ndarray) -> np.ndarray:
                block, bits = filters.find(length, hashes)
                return table[block] & bits == bits

            for length, rows, codes in _by_length(batch.column(0)):
                powers = _powers(length)
                for first in range(0, len(rows), max(1, _AT_ONCE // (length * len(letters)))):
                    part = codes[first : first + max(1, _AT_ONCE // (length * len(letters)))]
                    sums = np.concatenate([np.zeros((len(part), 1), np.uint64), np.cumsum(part * powers[:-1], axis=1, dtype=np.uint64)], axis=1)
                    if min(length - 1, LONGEST) in filters.places:
                        # Of equal letters in a row, deleting the first is enough.
                        word, place = np.nonzero(np.concatenate([np.ones((len(part), 1), bool), part[:, 1:] != part[:, :-1]], axis=1))
                        left = sums[word, place] + (sums[word, -1] - sums[word, place + 1]) * _INVERSE
                        for k in np.flatnonzero(known(length - 1, left)):
                            row, at = rows[first + word[k]], place[k]
                            out.append((texts[row][:at] + texts[row][at + 1 :], texts[row], counts[row]))
                    later = np.array([[LETTERS.find(c) for c in texts[r]] for r in rows[first : first + len(part)]])
                    word, place, letter = np.nonzero(np.arange(len(letters)) > later[:, :, None])
                    changed = sums[word, -1] + (letters[letter] - part[word, place]) * powers[place]
                    for k in np.flatnonzero(known(length, changed)):
                        row, at = rows[first + word[k]], place[k]
                        out.append((texts[row][:at] + LETTERS[letter[k]] + texts[row][at + 1 :], texts[row], counts[row]))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate((pa.string(), pa.string(), pa.int64()))], ["near", "word", "n"])

    return words.select("word", "n").mapInArrow(run, "near string, word string, n long")


def group_spellings(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Find each word's neighbours and the word that it is a variant of.

    ``words`` has distinct words of ``LETTERS`` and their counts, as ``word`` and ``n`` (at least 1). Two words are near
    if they differ by one inserted, deleted or replaced letter. A word's ``form`` is its near word of largest count
    (of equal ones, the first in code-point order), if that is at least ``ratio`` times its own; else null. ``root`` is the last
    word reached by following forms, or the word itself. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (near words) and
    ``form_n``. ``ratio`` is at least 2.
    """
    spark = words.sparkSession
    words = write_and_read(spark, words.select("word", "n"), run_location(spark, "vocabulary"))
    sizes = words.groupBy(F.least(F.length("word"), F.lit(LONGEST)).alias("length")).agg(F.count("*").alias("k"), F.max("n").alias("n")).collect()
    filters = _Filters({r.length: r.k for r in sizes})
    found = _candidates(words, filters, spark.sparkContext.broadcast(_fill(words, filters)))
    pairs = found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = pairs.select(F.inline(F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best")).select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    variant = F.expr(f"form_n >= {int(ratio)} * n")
    formed = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(variant, F.col("form")).alias("form"), F.when(variant, F.col("form_n")).alias("form_n"))
    formed = write_and_read(spark, formed, run_location(spark, "spellings"))
    # Counts grow by the ratio with each form, which bounds the length of a chain; each round doubles the reach.
    steps = math.log(max([r.n for r in sizes], default=1), ratio)
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps + 1)) if steps >= 1 else 0):
        roots = roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("beyond")), "root", "left").select("word", F.coalesce("beyond", "root").alias("root"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

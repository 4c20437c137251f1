"""Texts of an Arrow batch as byte blocks of bounded size, with words and span hashes found by whole-array steps.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
Hashes are 64 bits wide and depend on content alone, never on the process, the position or the block.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

#: Bytes of text worked on at once; a longer text makes a block of its own.
BLOCK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

WORD_BYTE = np.ones(256, bool)
WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(size, x, np.uint64) for x in (_BASE, _INVERSE))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for at least ``size`` positions."""
    return _powers(max(BLOCK_BYTES + 1, 1 << (size - 1).bit_length()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole of a 64-bit value."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash before each byte of ``data`` and after the last."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * powers(len(data) + 1)[0][: len(data)], dtype=np.uint64, out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span's bytes; equal contents have equal hashes wherever they stand."""
    return mix((prefix[ends] - prefix[starts]) * powers(len(prefix))[1][starts] + (ends - starts).astype(np.uint64))


class TextBlock:
    """Consecutive texts as one byte array; ``offsets`` has one more entry than there are texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def texts(self) -> list[bytes]:
        whole, at = self.data.tobytes(), self.offsets.tolist()
        return [whole[a:b] for a, b in zip(at, at[1:])]

    def take(self, rows: np.ndarray) -> TextBlock:
        """The given rows, in the order given."""
        texts = [self.data[self.offsets[r] : self.offsets[r + 1]] for r in rows]
        return TextBlock(np.concatenate(texts) if texts else self.data[:0], np.cumsum([0, *map(len, texts)]))

    def total(self, flags: np.ndarray) -> np.ndarray:
        """Per text, the sum of a number held for every byte."""
        running = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return running[self.offsets[1:]] - running[self.offsets[:-1]]

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the text it stands in."""
        inside = WORD_BYTE[self.data]
        before, after = np.empty_like(inside), np.empty_like(inside)
        if len(inside):
            before[1:], after[:-1] = inside[:-1], inside[1:]
            edges = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
            before[0] = after[-1] = False
            before[edges] = after[edges - 1] = False
        starts = np.flatnonzero(inside & ~before)
        return starts, np.flatnonzero(inside & ~after) + 1, self.rows_of(starts)


def _return_memory() -> None:
    """Give freed memory back to the system: a Python worker outlives its tasks, and would hold it while idle."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, TextBlock]]:
    """Cut a column of texts into blocks; yields each block's first row. A null counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, ends, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, TextBlock(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last
    _return_memory()


_KEPT: dict[Hashable, object] = {}


def keep[T](key: Hashable, build: Callable[[], T]) -> T:
    """What ``build`` returns, kept by a Python worker from task to task until another key is asked for."""
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = build()
    return _KEPT[key]


def forget() -> None:
    """Drop what ``keep`` holds; tasks that need much memory call this first."""
    _KEPT.clear()


def split_words[T](texts: list[bytes], known: dict[bytes, T], find: Callable[[list[bytes]], Iterable[T]], limit: int) -> list[list[bytes]]:
    """Words of each text, once ``known`` has a value for all of them.

    ``find`` gets the new words in ascending order. ``known`` starts anew when it would exceed ``limit`` words.
    """
    split = [t.split() for t in texts]
    words = set().union(*split)
    new = sorted(words.difference(known))
    if len(known) + len(new) > limit:
        known.clear()
        new = sorted(words)
    known.update(zip(new, find(new)))
    return split


def map_batches(frame: DataFrame, step: Callable[[pa.RecordBatch], dict[str, pa.Array | np.ndarray | list]], added: list[StructField], kept: list[str] | None = None) -> DataFrame:
    """Append columns that ``step`` computes from each Arrow batch.

    ``kept`` names the input columns to return (all by default). An added column replaces an input column
    of the same name, upper and lower case alike.
    """
    new = {f.name.lower() for f in added}
    kept = [c for c in (frame.columns if kept is None else kept) if c.lower() not in new]
    schema = StructType([frame.schema[c] for c in kept] + added)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = step(batch)
                columns = [batch.column(batch.schema.get_field_index(c)) for c in kept]
                columns += [made[f.name] if isinstance(made[f.name], pa.Array) else pa.array(made[f.name], arrow.field(f.name).type) for f in added]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) if c.type != f.type else c for c, f in zip(columns, arrow)], schema=arrow)

    return frame.mapInArrow(run, schema)

"""Word shingles of texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np

from campus_analytics.llm.blocks import LOWER, TextBlock, mix, prefix_hashes, span_hashes

_FACTORS = [np.uint64(x) for x in (0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F)]


def shingle_sets(block: TextBlock, width: int, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``width`` words: each text's hashes in ascending order, and where each text's begin.

    A text with fewer words has its whole sequence as one shingle; a text without words has none.
    """
    block = TextBlock(LOWER[block.data], block.offsets) if lower else block
    starts, ends, row = block.words()
    words = span_hashes(prefix_hashes(block.data), starts, ends)
    count = np.bincount(row, minlength=len(block))
    first = np.concatenate([[0], np.cumsum(count)])
    sums = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        sums += words[k : k + len(sums)] * (_FACTORS[k % len(_FACTORS)] + np.uint64(2 * (k // len(_FACTORS))))
    full = np.flatnonzero(row[: len(sums)] == row[width - 1 :]) if len(sums) else np.empty(0, np.int64)
    hashes, owner = [mix(sums[full])], [row[full]]
    short = np.flatnonzero((count > 0) & (count < width))
    if len(short):
        hashes.append(np.array([mix(np.add.reduce(words[first[r] : first[r] + count[r]] * np.arange(3, 3 + 2 * count[r], 2, dtype=np.uint64), keepdims=True))[0] ^ np.uint64(count[r]) for r in short], np.uint64))
        owner.append(short)
    hashes, owner = np.concatenate(hashes), np.concatenate(owner)
    turn = np.argsort(hashes)
    turn = turn[np.argsort(owner[turn].astype(np.uint16 if len(block) < 1 << 16 else np.int64), kind="stable")]
    hashes, owner = hashes[turn], owner[turn]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(block) + 1))

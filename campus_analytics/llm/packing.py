"""Packing of tokenized texts into fixed-length training sequences of balanced attention cost.

Attention inside a text costs a linear and a quadratic part of its length. Each task packs the texts it reads, a
group of bounded size at a time: the longest piece goes to the sequence with the lowest cost so far among those
with room for it. The sequences' sizes add up to the group's tokens (full ones, and powers of two for the rest), so
a piece that fits nowhere is cut and no place stays empty. No text is shuffled.
"""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from campus_analytics.llm.blocks import keep, split_words, text_blocks

#: Tokens packed together; a longer text makes a group of its own.
GROUP_TOKENS = 1 << 21
#: Distinct words whose ids a Python worker remembers.
MAX_WORDS = 800_000
#: Attention cost of n tokens of one text: n + n * n / QUADRATIC_FROM.
QUADRATIC_FROM = 2048


class WordTokenizer:
    """Token ids of texts, found once for each distinct word.

    The tokenizer must drop white space, treat letters one by one and keep a run of letters apart from what is not
    a letter. Then a word's ids don't depend on its neighbours, and a word of plain letters can go straight to the
    tokenizer's model.
    """

    #: Letters whose form in the model's alphabet is looked up beforehand; any other text takes the long way.
    LETTERS = [chr(c) for c in range(65, 256) if chr(c).isalpha() and c not in (0xAA, 0xBA, 0xB5)]
    #: Signs that may follow a word and never join it.
    SIGNS = b"!#$%&()*+,-./:;=?@[]^_`{|}~"

    def __init__(self, path: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.end = Tokenizer.from_file(path), np.uint32(end_id).tobytes()
        self.model = self.tokenizer.model
        split, normal = self.tokenizer.pre_tokenizer.pre_tokenize_str, self.tokenizer.normalizer.normalize_str
        self.letters = {ord(c): split(normal(c))[0][0] for c in self.LETTERS}
        self.alphabet = "".join(self.LETTERS)
        self.known: dict[bytes, bytes] = {}

    def _ids(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if text.isascii() and text.isalpha():
            return array("I", [t.id for t in self.model.tokenize(text.lower())]).tobytes()
        if not text.strip(self.alphabet):
            return array("I", [t.id for t in self.model.tokenize(text.translate(self.letters))]).tobytes()
        stem = word.rstrip(self.SIGNS)
        if len(stem) < len(word) and stem.decode(errors="replace")[-1:].isalpha():
            return self._stem(stem) + self._stem(word[len(stem) :])
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _stem(self, word: bytes) -> bytes:
        if word not in self.known:
            self.known[word] = self._ids(word)
        return self.known[word]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids, then the end id, as little-endian 32-bit numbers."""
        split = split_words(texts, self.known, lambda new: map(self._ids, new), MAX_WORDS)
        return [b"".join([*map(self.known.__getitem__, words), self.end]) for words in split]


def _tokenizer(path: str, end_id: int) -> WordTokenizer:
    return keep((__name__, path, end_id), lambda: WordTokenizer(path, end_id))


def balance(lengths: list[int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Pack texts of the given lengths without padding.

    Returns pieces as (text, start, length, sequence, offset). ``size`` is a power of two.
    """
    full, rest = divmod(sum(lengths), size)
    room = [size] * full + [1 << b for b in range(size.bit_length() - 1, -1, -1) if rest >> b & 1]
    capacity, cost = room.copy(), [0.0] * len(room)
    pieces, out, taken = [], [], 0

    def put(text: int, start: int, n: int, sequence: int) -> None:
        out.append((text, start, n, sequence, capacity[sequence] - room[sequence]))
        room[sequence] -= n
        cost[sequence] += n + n * n / QUADRATIC_FROM

    for text, n in enumerate(lengths):
        for start in range(0, n - size + 1, size):
            put(text, start, size, taken)
            taken += 1
        if n % size:
            pieces.append((-(n % size), text, n - n % size))
    heapq.heapify(pieces)
    open_, waiting = [], [(-room[k], k) for k in range(taken, len(room))]
    heapq.heapify(waiting)
    while pieces:
        n, text, start = heapq.heappop(pieces)
        n = -n
        while waiting and -waiting[0][0] >= n:
            k = heapq.heappop(waiting)[1]
            heapq.heappush(open_, (cost[k], k))
        while open_ and room[open_[0][1]] < n:
            k = heapq.heappop(open_)[1]
            if room[k]:
                heapq.heappush(waiting, (-room[k], k))
        if open_:
            k = heapq.heappop(open_)[1]
            put(text, start, n, k)
            if room[k]:
                heapq.heappush(open_, (cost[k], k))
        else:
            k = heapq.heappop(waiting)[1]
            part = room[k]
            put(text, start, part, k)
            heapq.heappush(pieces, (part - n, text, start + part))
    return out


def pack(docs: DataFrame, text: str = "text", id_col: str = "doc_id", size: int = 2048, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """Tokenize every text, add ``end_id`` to it, and pack the tokens into sequences of at most ``size``.

    Returns a row per piece: ``id_col``; ``start``, ``length`` and ``ids`` (binary, little-endian 32-bit numbers) of
    the piece; ``doc_tokens`` of its text; ``sequence_id`` and ``offset`` in its sequence. A null text counts as
    empty and has the end id alone. Rows that repeat are packed as often as they come. Every sequence is full, or
    its length is a power of two. ``tokenizer`` is a file of the ``tokenizers`` library that drops white space
    (``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names by default).
    """
    if size & (size - 1):
        raise ValueError("size must be a power of two")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    id_type = dict(docs.dtypes)[id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, sequences = _tokenizer(path, end_id), TaskContext.get().partitionId() << 32
        ids: list[pa.Array] = []
        tokens: list[bytes] = []
        held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequences, held
            pieces = balance([len(t) // 4 for t in tokens], size)
            names = pa.concat_arrays(ids)
            for k in range(0, len(pieces), 10_000):
                part = pieces[k : k + 10_000]
                doc, start, length, sequence, offset = map(np.array, zip(*part))
                yield pa.RecordBatch.from_arrays([
                    names.take(pa.array(doc)), pa.array(start), pa.array(length), pa.array([tokens[d][4 * s : 4 * (s + n)] for d, s, n, _, _ in part], pa.binary()),
                    pa.array([len(tokens[d]) // 4 for d in doc]), pa.array(sequence + sequences), pa.array(offset),
                ], [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequences += max(p[3] for p in pieces) + 1
            ids.clear()
            tokens.clear()
            held = 0

        for batch in batches:
            for first, block in text_blocks(batch.column(1)):
                ids.append(batch.column(0).slice(first, len(block)))
                tokens += words.encode(block.texts())
                held = sum(map(len, tokens)) // 4
                if held >= GROUP_TOKENS:
                    yield from packed()
        if tokens:
            yield from packed()

    return docs.select(id_col, text).mapInArrow(run, f"`{id_col}` {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")

"""Token counts under a unigram model, by dynamic programming over a trie.

A word's best segmentation is the one whose pieces have the largest summed score. The best score of a prefix does
not depend on what follows it, so new distinct words form a trie and each node gets its score once, for all words
that share the prefix. The node at which a word ends holds the word's token count, which is kept for the word.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from campus_analytics.llm.blocks import map_batches, split_words, text_blocks

#: Stands before every word, as in the vocabulary's pieces.
WORD_MARK = "▁"
#: Distinct words whose counts a Python worker remembers.
MAX_WORDS = 1_000_000


def load_pieces(path: str | None = None) -> dict[str, float]:
    """Pieces of a sentencepiece vocabulary and their log probabilities.

    The vocabulary ranks its pieces and does not hold probabilities; ranks stand for them by Zipf's law.
    ``path`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    plain = [k for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))]
    plain.sort(key=lambda k: (-model.get_score(k), k))
    total = math.log(sum(1 / (r + 1) for r in range(len(plain))))
    return {model.id_to_piece(k): -math.log(r + 1) - total for r, k in enumerate(plain)}


class UnigramTrie:
    """A vocabulary, linked for counting, and the counts of words seen so far."""

    def __init__(self, pieces: dict[str, float]):
        self.known: dict[bytes, int] = {}
        #: A character outside the vocabulary is spelled in bytes, a token each.
        self.byte_score = min(pieces.values(), default=0.0) - 10
        self._link(pieces)

    def _link(self, pieces: dict[str, float]) -> None:
        """Link the pieces so that one step per character finds all that end there (length and score)."""
        self.after: list[dict[str, int]] = [{}]
        self.ends: list[tuple[tuple[int, float], ...]] = [()]
        for piece, value in pieces.items():
            at = 0
            for char in piece:
                following = self.after[at].get(char)
                if following is None:
                    following = self.after[at][char] = len(self.after)
                    self.after.append({})
                    self.ends.append(())
                at = following
            self.ends[at] = ((len(piece), value),)
        self.shorter = [0] * len(self.after)
        level = list(self.after[0].values())
        while level:
            below = []
            for at in level:
                self.ends[at] += self.ends[self.shorter[at]]
                for char, following in self.after[at].items():
                    self.shorter[following] = self._follow(self.shorter[at], char)
                    below.append(following)
            level = below

    def _follow(self, at: int, char: str) -> int:
        while at and char not in self.after[at]:
            at = self.shorter[at]
        return self.after[at].get(char, 0)

    def count(self, words: Iterable[bytes]) -> Iterator[int]:
        """Tokens of each word; of equally good segmentations, the one with the fewest.

        Walks the trie of the words in depth: words come in ascending order, so what one shares with the one
        before is on the path already. Only that path is held.
        """
        score, tokens, matched, path = [0.0], [0], [0], ""
        for word in words:
            word = WORD_MARK + word.decode(errors="replace")
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del score[shared + 1 :], tokens[shared + 1 :], matched[shared + 1 :]
            state = matched[shared]
            for end in range(shared, len(word)):
                char = word[end]
                following = self.after[state].get(char)
                state = self._follow(state, char) if following is None else following
                ends = self.ends[state]
                if ends and ends[-1][0] == 1:
                    best, least = -math.inf, 0
                else:
                    size = len(char.encode())
                    best, least = score[end] + size * self.byte_score, tokens[end] + size
                for length, value in ends:
                    total = score[end + 1 - length] + value
                    if total > best or (total == best and tokens[end + 1 - length] < least):
                        best, least = total, tokens[end + 1 - length] + 1
                score.append(best)
                tokens.append(least)
                matched.append(state)
            path = word
            yield tokens[-1]


#: The trie of a Python worker outlives its tasks; the key tells the vocabulary.
_TRIES: dict[int, UnigramTrie] = {}


def count_tokens(docs: DataFrame, text: str = "text", pieces: dict[str, float] | None = None, columns: list[str] | None = None) -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` to every row; a null or empty text has none.

    Words are runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
    ``columns`` names the input columns to return (all by default). An added column replaces one of its name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces() if pieces is None else pieces)
    vocabulary = zlib.crc32(repr(sorted(shared.value.items())).encode())

    def step(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        if vocabulary not in _TRIES:
            _TRIES.clear()
            _TRIES[vocabulary] = UnigramTrie(shared.value)
        trie, out = _TRIES[vocabulary], np.zeros((2, batch.num_rows), np.int64)
        for first, block in text_blocks(batch.column(text)):
            for k, words in enumerate(split_words(block.texts(), trie.known, trie.count, MAX_WORDS), first):
                out[:, k] = len(words), sum(map(trie.known.__getitem__, words))
        return {"n_words": out[0], "n_tokens": out[1]}

    return map_batches(docs, step, [StructField("n_words", LongType()), StructField("n_tokens", LongType())], columns)

"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur in a language's sample. The language whose sample covers
it with the fewest phrases, each weighed by what it takes to point into that sample, is the text's language. A
suffix automaton of the sample tells in one step per character whether a phrase goes on. Its steps form a table, so
all pieces of a block of texts are parsed side by side in every language.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from campus_analytics.llm.blocks import TextBlock, map_batches, text_blocks

#: A language's sample: this many texts at most, each cut to this many characters.
SAMPLE_TEXTS, SAMPLE_CHARS = 64, 600
UNKNOWN = "und"
#: Characters parsed in one go; a phrase ends where a piece of a text ends.
_PIECE = 256
_STAY, _STRANGE, _GAP = 0, 1, 2


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def learn_samples(docs: DataFrame, text: str = "text", lang: str = "lang", texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """A sample of each language's texts: one of each of ``texts`` parts by content hash, cut to ``chars``.

    The choice depends on the rows alone. Rows with a null or blank text or language are left out.
    """
    # Only the beginnings are compared, and each task keeps one per part, so no whole text is shuffled.
    rows = docs.where(F.col(lang).isNotNull() & (F.length(F.trim(text)) > 0)).select(
        F.col(lang).alias("lang"), F.struct(F.xxhash64(text).alias("h"), F.substring(text, 1, chars).alias("text")).alias("one"))
    chosen = rows.groupBy("lang", F.pmod("one.h", F.lit(texts)).alias("part")).agg(F.min("one").alias("one"))
    found = chosen.select("lang", "one.h", "one.text").orderBy("lang", "h").collect()
    out: dict[str, list[str]] = {}
    for row in found:
        out.setdefault(row["lang"], []).append(row["text"])
    return {k: " ".join(v) for k, v in out.items()}


def suffix_automaton(text: np.ndarray, symbols: int) -> np.ndarray:
    """Step table of the automaton that follows exactly the substrings of ``text``; -1 where none goes on."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text.tolist():
        new = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = steps[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(steps)
                steps.append(steps[target].copy())
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = link[new] = copy
                while at >= 0 and steps[at].get(symbol) == target:
                    steps[at][symbol] = copy
                    at = link[at]
        last = new
    table = np.full((len(steps), symbols), -1, np.int64)
    for state, out in enumerate(steps):
        table[state, list(out)] = list(out.values())
    return table


class CrossParser:
    """Counts the phrases of texts in every language at once."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        alphabet = sorted({c for text in samples.values() for c in text.lower() if c.isalpha() and len(c) == 1})
        self.symbol = np.where(_letters(), _STRANGE, _GAP).astype(np.int32)
        for k, char in enumerate(alphabet, 3):
            self.symbol[[ord(char), *(ord(c) for c in [char.upper()] if len(c) == 1)]] = k
        width = len(alphabet) + 3
        tables, self.roots, self.weights, base = [], [], [], 0
        for language in self.languages:
            sample = self.symbol[np.frombuffer(samples[language].encode("utf-32-le", "replace"), np.uint32)]
            table = suffix_automaton(sample, width)
            table[table >= 0] += base
            # A phrase that can't go on ends, and its last character begins the next one.
            again = np.where(table[0] >= 0, table[0], base) * 2 + 1
            table = np.where(table >= 0, table * 2, again)
            table[:, _STAY] = 2 * (base + np.arange(len(table)))
            # The next state's place in the table, doubled, and one more if a phrase ended.
            tables.append((table >> 1) * (2 * width) + (table & 1))
            self.roots.append(2 * base * width)
            self.weights.append(math.log2(len(sample) + 1))
            base += len(table)
        self.table = np.concatenate(tables).ravel().astype(np.int32)

    def cost(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Weighed phrases per character, a row per text and a column per language."""
        sizes = np.diff(offsets)
        pieces = -(-sizes // _PIECE)
        owner = np.repeat(np.arange(len(sizes)), pieces)
        rank = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = offsets[owner] + rank * _PIECE
        place = starts[:, None] + np.arange(_PIECE)
        lanes = np.where(place < offsets[owner + 1][:, None], symbols[np.minimum(place, len(symbols) - 1)], _STAY).T.copy()
        phrases = np.ones((len(self.languages), len(owner)), np.int32)
        at = np.repeat(np.array(self.roots, np.int32)[:, None], len(owner), axis=1)
        for column in lanes:
            at = self.table[(at >> 1) + column]
            phrases += at & 1
        total = np.stack([np.bincount(owner, p, len(sizes)) for p in phrases], axis=1)
        return total * self.weights / np.maximum(sizes, 1)[:, None]


@lru_cache(maxsize=1)
def _parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    """Built once by each Python worker."""
    return CrossParser(dict(samples))


def _readable(block: TextBlock) -> TextBlock:
    """The same texts, with a replacement character for bytes that are not UTF-8."""
    try:
        block.data.tobytes().decode()
        return block
    except UnicodeDecodeError:
        texts = [t.decode(errors="replace").encode() for t in block.texts()]
        return TextBlock(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))


def identify_language(docs: DataFrame, samples: dict[str, str], text: str = "text", columns: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row.

    ``score`` is between 0 and 1: how far the best language's cost lies below the second's (1 if there is one
    language). A text that is null or has no letter is ``und`` with score 0, and so is every text if there is no
    sample. Of equal languages the first by name is taken. ``columns`` names the input columns to return (all by
    default); an added column replaces one of its name.
    """
    known = tuple(sorted(samples.items()))

    def step(batch: pa.RecordBatch) -> dict[str, list | np.ndarray]:
        names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
        for first, block in text_blocks(batch.column(text)) if known else ():
            parser, block = _parser(known), _readable(block)
            chars = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), np.uint32)
            begins = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])[block.offsets]
            lettered = np.concatenate([[0], np.cumsum(_letters()[chars])])[begins]
            rows = np.flatnonzero(np.diff(lettered) > 0)
            if not len(rows):
                continue
            cost = parser.cost(parser.symbol[chars], begins)[rows]
            best = cost.argmin(axis=1)
            least = cost[np.arange(len(rows)), best]
            cost[np.arange(len(rows)), best] = np.inf
            scores[first + rows] = 1 - least / cost.min(axis=1)
            for row, k in zip((first + rows).tolist(), best.tolist()):
                names[row] = parser.languages[k]
        return {"lang_pred": names, "score": scores}

    return map_batches(docs, step, [StructField("lang_pred", StringType()), StructField("score", DoubleType())], columns)


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """True for the rows kept from learning: one fold by the checksum of the id's text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(False))

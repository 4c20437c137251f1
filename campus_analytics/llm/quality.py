"""Quality rules as a short-circuit cascade.

Each rule rejects texts by one measure. The cascade first runs every rule on a sample, in the tasks that hold it,
and notes what each costs and which texts it rejects. Then it orders the rules by rejections per second, counting
only texts that earlier rules leave. In the full run a rule sees only texts that no earlier rule has rejected. The
order changes the cost and never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BooleanType, LongType, StructField

from campus_analytics.llm.blocks import WORD_BYTE, TextBlock, map_batches, mix, prefix_hashes, span_hashes, text_blocks

#: Share of the rows that rules are timed on.
SAMPLE = 0.01

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LETTER = _UPPER.copy()
_LETTER[97:123] = True


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the keys, and a flag for each but the first that equals the one before in that order."""
    order = np.argsort(keys, kind="stable")
    return order, keys[order[1:]] == keys[order[:-1]]


def n_words(block: TextBlock) -> np.ndarray:
    return np.bincount(block.words()[2], minlength=len(block))


def word_chars(block: TextBlock) -> np.ndarray:
    """Code points inside words."""
    return block.total(WORD_BYTE[block.data] & ((block.data & 0xC0) != 0x80))


def n_symbols(block: TextBlock) -> np.ndarray:
    """Characters ``# * $ % & | < >``."""
    return block.total(_SYMBOL[block.data])


def n_letters(block: TextBlock) -> np.ndarray:
    """Letters A-Z and a-z."""
    return block.total(_LETTER[block.data])


def n_capitals(block: TextBlock) -> np.ndarray:
    """Letters A-Z."""
    return block.total(_UPPER[block.data])


def n_dup_lines(block: TextBlock) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    feeds = np.flatnonzero(block.data == 10)
    starts = np.unique(np.concatenate([block.offsets[:-1], feeds + 1]))
    starts = starts[starts < len(block.data)]
    if not len(starts):
        return np.zeros(len(block), np.int64)
    row = block.rows_of(starts)
    ends = np.minimum(np.append(starts[1:], len(block.data)), block.offsets[row + 1])
    ends -= (block.data[ends - 1] == 10) & (ends > starts)
    inside = np.concatenate([[0], np.cumsum(WORD_BYTE[block.data])])
    full = inside[ends] > inside[starts]
    starts, ends, row = starts[full], ends[full], row[full]
    order, same = _repeats(mix(span_hashes(prefix_hashes(block.data), starts, ends) + row.astype(np.uint64)))
    return np.bincount(row[order[1:][same]], minlength=len(block))


def n_repeat_words(block: TextBlock) -> np.ndarray:
    """Words in windows of three words that the text has twice or more, the first occurrence included."""
    starts, ends, row = block.words()
    if len(starts) < 3:
        return np.zeros(len(block), np.int64)
    words = span_hashes(prefix_hashes(block.data), starts, ends)
    keys = mix(words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(5) + words[2:] * np.uint64(7) + row[:-2].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    windows = np.flatnonzero(row[:-2] == row[2:])
    order, same = _repeats(keys[windows])
    again = np.zeros(len(starts), bool)
    for k in (order[1:][same], order[:-1][same]):
        for step in range(3):
            again[windows[k] + step] = True
    return np.bincount(row[again], minlength=len(block))


@dataclass(frozen=True)
class Rule:
    """Rejects texts by some measures; ``rejects`` gets their values in the order of ``measures``."""

    name: str
    measures: tuple[Callable[[TextBlock], np.ndarray], ...]
    rejects: Callable[..., np.ndarray]


#: Limits that running prose keeps well within: the last three catch tables and markup, shouting and boilerplate.
RULES = (
    Rule("too_few_words", (n_words,), lambda words: words < 50),
    Rule("repetitive", (n_words, n_repeat_words), lambda words, again: 100 * again > 50 * words),
    Rule("symbols", (n_words, n_symbols), lambda words, symbols: 100 * symbols > 30 * words),
    Rule("capitals", (n_letters, n_capitals), lambda letters, capitals: 100 * capitals > 40 * letters),
    Rule("repeated_lines", (n_words, n_dup_lines), lambda words, lines: 4 * lines > words),
)


class _Measured:
    """Measures of a block, each computed once for every text that needs it."""

    def __init__(self, block: TextBlock):
        self.block, self.values, self.known = block, {}, {}

    def get(self, measure: Callable[[TextBlock], np.ndarray], rows: np.ndarray) -> np.ndarray:
        values = self.values.setdefault(measure, np.zeros(len(self.block), np.int64))
        known = self.known.setdefault(measure, np.zeros(len(self.block), bool))
        missing = rows[~known[rows]]
        if len(missing):
            values[missing] = measure(self.block if len(missing) == len(self.block) else self.block.take(missing))
            known[missing] = True
        return values[rows]

    def rejected(self, rule: Rule, rows: np.ndarray) -> np.ndarray:
        return rule.rejects(*(self.get(m, rows) for m in rule.measures))


def order_rules(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, sample: float = SAMPLE, seed: int = 11) -> list[Rule]:
    """Order rules by the texts each rejects per second, among those that the rules before it leave."""
    rules = list(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, verdicts = np.zeros(len(rules)), {}
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                rows, verdict = np.arange(len(block)), np.zeros(len(block), np.int64)
                for k, rule in enumerate(rules):
                    began = time.perf_counter()
                    verdict |= _Measured(block).rejected(rule, rows).astype(np.int64) << k
                    seconds[k] += time.perf_counter() - began
                for v, n in zip(*np.unique(verdict, return_counts=True)):
                    verdicts[int(v)] = verdicts.get(int(v), 0) + int(n)
        yield pa.RecordBatch.from_pydict({"rule": [*range(len(rules)), *[None] * len(verdicts)], "verdict": [*[None] * len(rules), *verdicts], "amount": [*seconds, *map(float, verdicts.values())]},
                                         pa.schema([("rule", pa.int32()), ("verdict", pa.int64()), ("amount", pa.float64())]))

    sums = (docs.select(text).sample(False, sample, seed).mapInArrow(run, "rule int, verdict long, amount double")
            .groupBy("rule", "verdict").agg(F.sum("amount").alias("amount")).collect())
    cost = {r.rule: r.amount for r in sums if r.rule is not None}
    left = {r.verdict: r.amount for r in sums if r.verdict is not None}
    order: list[int] = []
    while len(order) < len(rules):
        gain = {k: sum(n for v, n in left.items() if v >> k & 1) / max(cost.get(k, 0), 1e-9) for k in range(len(rules)) if k not in order}
        order.append(max(gain, key=lambda k: (gain[k], -cost.get(k, 0))))
        left = {v: n for v, n in left.items() if not v >> order[-1] & 1}
    return [rules[k] for k in order]


def judge_quality(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, report: Sequence[Callable[[TextBlock], np.ndarray]] = (), columns: list[str] | None = None, sample: float = SAMPLE) -> DataFrame:
    """Run the cascade over every text.

    Returns all rows with the input's ``columns`` (all by default), a long column for each measure in ``report``,
    named for it and computed for every text, and ``kept``: true if no rule rejects the text. A null text counts
    as empty. An added column replaces an input column of its name.
    """
    ordered = order_rules(docs, text, rules, sample)

    def step(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        out = {m.__name__: np.zeros(batch.num_rows, np.int64) for m in report} | {"kept": np.zeros(batch.num_rows, bool)}
        for first, block in text_blocks(batch.column(text)):
            measured, rows = _Measured(block), np.arange(len(block))
            for m in report:
                out[m.__name__][first : first + len(block)] = measured.get(m, rows)
            for rule in ordered:
                rows = rows[~measured.rejected(rule, rows)]
            out["kept"][first + rows] = True
        return out

    return map_batches(docs, step, [*(StructField(m.__name__, LongType()) for m in report), StructField("kept", BooleanType())], columns)

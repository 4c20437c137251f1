"""Mixing sources to target sizes by entropy balancing.

Every unit of text (a word or token) gets a rate: how often the mix takes it. Of all rates that meet the targets and
stay under a limit, entropy balancing takes those closest to one in relative entropy. They are exponentials of one
multiplier per target. Newton's method finds the multipliers; Spark sums the gradient and curvature in every round.
Rates then become whole copies: inside each part of a source, long texts first, a text gets one copy more or less so
that what was taken stays next to what the rates ask for.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from campus_analytics.llm.blocks import map_batches, text_blocks
from campus_analytics.session import run_location
from campus_analytics.sources.sinks import write_and_read

#: Rows of a source whose copies are settled one after another.
PART_ROWS = 20_000
#: Multiplier of a label of which nothing is wanted.
NOTHING = -60.0


def count_words(docs: DataFrame, text: str = "text", name: str = "size", columns: list[str] | None = None) -> DataFrame:
    """Add the number of words (runs of bytes other than space and the controls 9 to 13); a null text has none."""

    def step(batch: pa.RecordBatch) -> dict[str, list[int]]:
        return {name: [len(t.split()) for _, block in text_blocks(batch.column(text)) for t in block.texts()]}

    return map_batches(docs, step, [StructField(name, LongType())], columns)


def weighted_targets(sizes: Mapping[str | None, int], weights: Sequence[float], limit: float) -> dict[str | None, float]:
    """Share the total size among sources by weight.

    Sources take the weights in turn, in code point order with null last. No target exceeds ``limit`` times its
    source; what is above goes to the others by weight until none is.
    """
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-8")))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    out: dict[str | None, float] = {}
    left, total = set(order), float(sum(sizes.values()))
    while left:
        unit = (total - sum(out.values())) / sum(weight[s] for s in left)
        over = {s for s in left if unit * weight[s] > limit * sizes[s]}
        if not over:
            out |= {s: unit * weight[s] for s in left}
            break
        out |= {s: float(limit * sizes[s]) for s in over}
        left -= over
    return {s: out[s] for s in order}


def _total(value: Column) -> Column:
    """A sum that does not depend on the order of the rows, so that reruns agree."""
    return F.sum(value.cast("decimal(38,6)")).cast("double")


def newton_step(rows: np.ndarray, columns: np.ndarray, curvature: np.ndarray, gap: np.ndarray) -> np.ndarray:
    """Solve ``curvature * step = gap`` by conjugate gradients; the symmetric matrix is given by its entries.

    Labels without curvature stay where they are.
    """
    diagonal = np.bincount(rows[rows == columns], curvature[rows == columns], len(gap))
    scale = np.where(diagonal > 0, 1 / np.sqrt(np.where(diagonal > 0, diagonal, 1)), 0.0)
    entries = curvature * scale[rows] * scale[columns]
    step, left = np.zeros(len(gap)), gap * scale
    along, start = left, left @ left
    for _ in range(2 * len(gap)):
        if left @ left <= 1e-24 * start:
            break
        bent = np.bincount(rows, entries * along[columns], len(gap))
        if along @ bent <= 1e-14 * (along @ along):
            break
        share, before = (left @ left) / (along @ bent), left @ left
        step, left = step + share * along, left - share * bent
        along = left + (left @ left) / before * along
    return step * scale


def balance_rates(cells: DataFrame, targets: Mapping[str, Mapping[str | None, float]], limit: float, rounds: int = 60) -> dict[str, dict[str | None, float]]:
    """Multiplier of each label, so that every label's mass, taken at the rates, meets its target.

    ``cells`` has a string column for each key of ``targets`` and ``size``. A row's rate is the exponential of its
    labels' multipliers, at most ``limit``. The multipliers minimise a convex dual function. Each Newton round sums its
    gradient and curvature over the cells in Spark; only sums per label, and per pair of labels that meet in a cell,
    reach the driver. A second pass finds how far to go along the step. Raises an error if a target is missed by more
    than a millionth and more than 1.
    """
    labels = [(c, v) for c, values in targets.items() for v in values]
    goal = np.array([targets[c][v] for c, v in labels], float)
    at = {label: k for k, label in enumerate(labels)}
    top = float(np.log(limit))
    spark = cells.sparkSession
    masses = cells.where("size > 0").groupBy(*targets).agg(F.sum("size").alias("size"))
    masses = write_and_read(spark, masses, run_location(spark, "mixing_cells"))

    def summed(values: np.ndarray) -> Column:
        return sum((_lookup(c, {v: values[at[c, v]] for v in targets[c]}) for c in targets), F.lit(0.0))

    def mass(exponent: Column) -> Column:
        return F.col("size") * F.exp(F.least(exponent, F.lit(top)))

    pairs = F.explode(F.array(*(F.struct(F.lit(a).alias("a"), F.col(a).alias("va"), F.lit(b).alias("b"), F.col(b).alias("vb"))
                                for a in targets for b in targets)))

    def sums(values: np.ndarray) -> tuple[np.ndarray, ...]:
        """Taken mass and excess over the limit of each label, and the entries of the curvature."""
        cell = masses.withColumn("_over", summed(values) - top)
        cell = cell.select(mass(F.col("_over") + top).alias("_mass"), "_over", pairs.alias("_p"))
        bent = F.when(F.col("_over") <= 1e-9, F.col("_mass")).otherwise(0.0)
        found = cell.groupBy("_p").agg(_total(F.col("_mass")).alias("taken"), _total(bent).alias("bent"), F.min("_over").alias("over")).collect()
        found.sort(key=lambda r: (at[r["_p"].a, r["_p"].va], at[r["_p"].b, r["_p"].vb]))
        rows, columns = (np.array([at[r["_p"][c], r["_p"]["v" + c]] for r in found], np.int64) for c in "ab")
        taken, over = np.zeros(len(labels)), np.zeros(len(labels))
        own = rows == columns
        taken[rows[own]] = np.array([r["taken"] for r in found], float)[own]
        over[rows[own]] = np.array([r["over"] for r in found], float)[own]
        return taken, over, rows, columns, np.array([r["bent"] for r in found], float)

    shares = 2.0 ** np.arange(2, -13, -1)
    multiplier = np.where(goal > 0, 0.0, NOTHING)
    for _ in range(rounds):
        taken, over, rows, columns, curvature = sums(multiplier)
        gap = np.where(goal > 0, goal - taken, 0.0)
        # A label whose every cell is at the limit can't take more.
        missed = [x for x, wants, room, most in zip(labels, gap, over, goal) if room > 1e-9 and wants > max(1e-6 * most, 1)]
        if missed or np.all(np.abs(gap) <= np.maximum(1e-8 * goal, 1e-4)):
            break
        # Beyond the limit the dual has no curvature. A label that takes too much there returns to the limit first,
        # which changes no rate; one column at a time, since columns share cells.
        idle = (over > 1e-9) & (gap < 0)
        if idle.any():
            column = labels[int(np.argmax(idle))][0]
            multiplier -= np.where(idle & np.array([c == column for c, _ in labels]), over, 0.0)
            continue
        step = newton_step(rows, columns, curvature, gap)
        length = np.abs(step).max()
        if length < 1e-12:
            break
        unit = step / length
        # The dual's slope along the step grows with the share taken; the best share has the slope closest to 0.
        ahead, along = summed(multiplier), summed(unit)
        slopes = masses.select("size", ahead.alias("_ahead"), along.alias("_along")).agg(
            *(_total(mass(F.col("_ahead") + float(s * length) * F.col("_along")) * F.col("_along")) for s in shares)).first()
        multiplier += shares[np.argmin(np.abs(np.array(slopes, float) - goal @ unit))] * step
    missed = missed or [label for label, x, y in zip(labels, goal, taken) if abs(x - y) > max(1e-6 * x, 1)]
    if missed:
        raise ValueError(f"targets that no rates up to {limit} meet together: {missed[:5]}")
    return {c: {v: round(float(multiplier[at[c, v]]), 9) for v in values} for c, values in targets.items()}


def _lookup(column: str, values: Mapping[str | None, float]) -> Column:
    """The number that belongs to a row's label."""
    named = [x for k, v in values.items() if k is not None for x in (F.lit(k), F.lit(float(v)))]
    found = F.try_element_at(F.create_map(*named), F.col(column)) if named else F.lit(None).cast("double")
    return F.coalesce(found, F.lit(float(values.get(None, 0.0))))


def mix(docs: DataFrame, targets: Mapping[str, Mapping[str | None, float]], size: str = "size", id_col: str = "doc_id", limit: int = 3) -> DataFrame:
    """Add ``_copies`` to every row: how often the mix takes it, 0 to ``limit`` times.

    ``targets`` gives, for one or more string columns, the size wanted of each of their values. ``size`` is a
    column of whole numbers. Rows of size 0 are taken once. Reruns on the same rows agree; repeated rows are
    settled one by one. A column ``_copies`` of the input is replaced.
    """
    spark, docs = docs.sparkSession, docs.drop("_copies")
    rate_col, part_col = (name + "_" * max(map(len, docs.columns)) for name in ("_rate", "_part"))
    narrow = write_and_read(spark, docs.select(*targets, F.col(size).alias("size")), run_location(spark, "mixing_sizes"))
    rates = balance_rates(narrow, targets, limit)
    exponent = sum((_lookup(c, v) for c, v in rates.items()), F.lit(0.0))
    first = next(iter(targets))
    parts = narrow.groupBy(first).agg(F.ceil(F.count("*") / PART_ROWS).alias("n")).collect()
    part = F.pmod(F.xxhash64(id_col), _lookup(first, {r[first]: r["n"] for r in parts}).cast("long"))
    placed = docs.withColumns({rate_col: F.least(F.exp(exponent), F.lit(float(limit))), part_col: F.xxhash64(F.col(first), part)})
    ordered = placed.repartition(part_col).sortWithinPartitions(part_col, F.desc(size), id_col)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, owed = None, 0.0
        for batch in batches:
            copies = []
            for of, n, rate in zip(*(batch.column(c).to_pylist() for c in (part_col, size, rate_col))):
                if of != current:
                    current, owed = of, 0.0
                if not n:
                    copies.append(1)
                    continue
                owed += n * rate
                low = int(rate)
                taken = min(max(round(owed / n), low), min(low + 1, limit))
                owed -= taken * n
                copies.append(taken)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(copies, pa.int32())], [*names, "_copies"])

    return ordered.mapInArrow(run, StructType([*docs.schema.fields, StructField("_copies", IntegerType())]))

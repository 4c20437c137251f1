"""Exact n-gram Jaccard join: every link between texts whose sets of word shingles are alike enough.

1. Texts with equal sets stand for one another; only distinct sets are compared.
2. Two sets with a similarity of t share one of their rarest (1 - t) shares of shingles, and their sizes differ by
   the factor t at most. Sets that share such a shingle and have neighbouring size classes are put in one family;
   all links lie inside families. Rarity comes from a table of document counts, whose cells grow with the texts:
   if too many shingles shared a cell, common ones would pass for rare and join families that have no link.
3. In a family, a signature tree holds the OR of the members' shingle bitmaps and their range of sizes at every
   node. Walking two nodes at once skips all their pairs when even the largest possible overlap is too small, or
   when they are known to be connected. A first walk over the bitmaps alone splits families, so that only texts
   with a possible partner are gathered; a second walk compares the pairs that remain exactly.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from campus_analytics.llm.blocks import forget, mix, text_blocks
from campus_analytics.llm.components import connected_components
from campus_analytics.llm.shingles import shingle_sets
from campus_analytics.session import run_location
from campus_analytics.sources.sinks import write_and_read

#: Least and most cells of the table of document counts, as powers of two, and cells in one of its rows.
CELL_BITS, ROW_CELLS = (22, 26), 1 << 16
#: Bytes of text for each of these cells, and for each partition in which families are compared.
CELL_BYTES, PARTITION_BYTES = 64, 32 << 20
#: Shingles of a family compared in one task; a larger family is compared block by block.
FAMILY_SHINGLES = 2 << 20
_LEAF = 8
_COLUMNS = ["id", "set", "n", "bits", "row"]


def _set_ids(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One 64-bit name per set."""
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(0x632BE59BD9B4E019)), dtype=np.uint64)])
    return mix(running[at[1:]] - running[at[:-1]] + np.diff(at).astype(np.uint64)).view(np.int64)


def _bitmap(hashes: np.ndarray) -> bytes:
    """A bit per shingle, in a power of two of at least twice as many bits."""
    bits = np.zeros(1 << max(6, int(2 * len(hashes) - 1).bit_length()), bool)
    bits[(hashes & np.uint64(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _bitmaps(rows: list[bytes]) -> np.ndarray:
    """Bitmaps of one size as an array: larger ones are folded to the smallest."""
    size = min(map(len, rows))
    return np.stack([np.bitwise_or.reduce(np.frombuffer(r, np.uint64).reshape(-1, size // 8)) for r in rows])


def cell_bits(size: int) -> int:
    """Cells, as a power of two, of the table of document counts for ``size`` bytes of text."""
    least, most = CELL_BITS
    return min(most, max(least, (size // CELL_BYTES).bit_length()))


def _describe(docs: DataFrame, width: int, bits: int) -> DataFrame:
    """A row per text with its set's name, size and bitmap; and each task's document counts, a row for many cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        cells = np.zeros(1 << bits, np.uint32)
        for batch in batches:
            ids = batch.column(0)
            for first, block in text_blocks(batch.column(1)):
                hashes, at = shingle_sets(block, width)
                np.add.at(cells, (hashes >> np.uint64(64 - bits)).astype(np.int64), 1)
                n = len(block)
                yield pa.RecordBatch.from_arrays([ids.slice(first, n), pa.array(_set_ids(hashes, at)), pa.array(np.diff(at)), pa.array([_bitmap(hashes[a:b]) for a, b in zip(at, at[1:])], pa.binary()), pa.nulls(n, pa.int32())], _COLUMNS)
        rows = cells.reshape(-1, ROW_CELLS)
        used = np.flatnonzero(rows.any(axis=1))
        none = pa.nulls(len(used), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, pa.array([zlib.compress(np.minimum(rows[r], 0xFFFF).astype(np.uint16).tobytes(), 1) for r in used], pa.binary()), pa.array(used.astype(np.int32))], _COLUMNS)

    return docs.mapInArrow(run, "id long, set long, n long, bits binary, row int")


def _counts(described: DataFrame, bits: int) -> np.ndarray:
    """The table of document counts, in steps of an eighth of a power of two.

    It holds a byte per cell, 64 MB at most. A cell counts up to 65,535 texts of a task.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[row] = sums.get(row, 0) + np.frombuffer(zlib.decompress(cells.as_buffer()), np.uint16).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([(8 * np.log2(x + 1.0)).astype(np.uint8).tobytes() for x in sums.values()], pa.binary())], ["row", "cells"])

    table = np.zeros(((1 << bits) // ROW_CELLS, ROW_CELLS), np.uint8)
    # One job sums all rows at once; a local iterator would sum them partition after partition.
    summed = described.where("row IS NOT NULL").select("row", F.col("bits").alias("cells")).repartition("row").mapInArrow(add, "row int, cells binary").toArrow()
    for row, cells in zip(summed["row"].to_pylist(), summed["cells"]):
        table[row] = np.frombuffer(cells.as_buffer(), np.uint8)
    return table.ravel()


def _rare_shingles(docs: DataFrame, width: int, percent: int, counts) -> DataFrame:
    """The shingles of each set of which a similar set must share one, with the set's name and size class."""
    step = math.log(100 / percent) * 1.001

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = counts.value
        bits = len(table).bit_length() - 1
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                hashes, at = shingle_sets(block, width)
                size = np.diff(at)
                owner = np.repeat(np.arange(len(block)), size)
                # Ascending by text, then by count; hashes ascend already, so ties keep one order everywhere.
                order = np.argsort(table[(hashes >> np.uint64(64 - bits)).astype(np.int64)], kind="stable")
                order = order[np.argsort(owner[order].astype(np.uint16 if len(block) < 1 << 16 else np.int64), kind="stable")]
                taken = np.arange(len(hashes)) - at[owner] < (size - -(-percent * size // 100) + 1)[owner]
                text = owner[taken]
                yield pa.RecordBatch.from_pydict({
                    "shingle": hashes[order[taken]].view(np.int64), "set": _set_ids(hashes, at)[text],
                    "class": (np.log(np.maximum(size, 1)) / step).astype(np.int32)[text],
                })

    return docs.mapInArrow(run, "shingle long, set long, class int")


def _node(*columns: str) -> F.Column:
    return F.xxhash64(*columns)


def _families(rare: DataFrame) -> DataFrame:
    """Sets that may be linked, as ``family`` and ``set``; a set can be in two families."""
    shared = rare.join(rare.groupBy("shingle").agg(F.count("*").alias("k")).where("k > 1").select("shingle"), "shingle").distinct()
    placed = shared.select("shingle", "set", "class", F.explode(F.array(F.col("class"), F.col("class") + 1)).alias("window"))
    least = placed.groupBy("shingle", "window").agg(F.min("set").alias("least"), F.max("set").alias("most")).where("least <> most").drop("most")
    links = placed.join(least, ["shingle", "window"]).select("set", "class", "window", "least").distinct()
    links = write_and_read(rare.sparkSession, links, run_location(rare.sparkSession, "shared_shingles"))
    label = connected_components(links.select(_node("set", "window").alias("a"), _node("least", "window").alias("b")))
    members = links.select("set", "class", "window", _node("set", "window").alias("node")).distinct().join(label, "node")
    # Sets of one class meet in that class's own window; its neighbour's window only adds pairs of both classes.
    useful = members.groupBy("component").agg(F.max(F.expr("class = window")).alias("own")).where("own").select("component")
    return members.join(useful, "component").select(F.col("component").alias("family"), "set")


def similar_pairs(maps: np.ndarray, size: np.ndarray, percent: int, linked: Callable[[int, int], bool], sides: np.ndarray | None = None) -> np.ndarray:
    """Links between sets that connect all whom any chain of links connects.

    ``maps`` and ``size`` hold a bitmap and a size per set; ``linked`` decides pairs that these can't rule out.
    ``sides`` limits the comparison to pairs from different sides.
    """
    order = np.array(sorted(range(len(size)), key=lambda k: maps[k].tobytes()))
    maps, size = maps[order], size[order]
    levels = [(maps, size, size, np.bitwise_count(maps).sum(axis=1, dtype=np.int64))]
    while len(levels[-1][1]) > 1:
        cut = np.arange(0, len(levels[-1][1]), _LEAF)
        levels.append(tuple(f.reduceat(x, cut) for f, x in zip((np.bitwise_or, np.minimum, np.maximum, np.minimum), levels[-1])))
    group, found = np.arange(len(order)), []
    side = None if sides is None else sides[order]
    todo = [(len(levels) - 1, 0, 0)]
    while todo:
        level, a, b = todo.pop()
        if level == 0:
            if group[a] != group[b] and (side is None or side[a] != side[b]) and linked(order[a], order[b]):
                found.append((order[a], order[b]))
                group[group == group[b]] = group[a]
            continue
        span = _LEAF**level
        one, two = group[a * span : (a + 1) * span], group[b * span : (b + 1) * span]
        if (one == two[0]).all() and (two == two[0]).all():
            continue
        union, low, high, least = levels[level - 1]
        first, second = (np.arange(k * _LEAF, min((k + 1) * _LEAF, len(low))) for k in (a, b))
        shared = np.bitwise_count(union[first][:, None] & union[second][None]).sum(axis=2, dtype=np.int64)
        # Shingles that the sets of one node have and those of the other lack, at least; and common ones, at most.
        apart = np.maximum(0, least[first][:, None] - shared), np.maximum(0, least[second][None] - shared)
        most = np.minimum(high[first][:, None] - apart[0], high[second][None] - apart[1])
        near = (100 * most >= percent * (most + apart[0] + apart[1])) & (100 * high[first][:, None] >= percent * low[second][None]) & (100 * high[second][None] >= percent * low[first][:, None])
        todo += [(level - 1, int(first[i]), int(second[j])) for i, j in np.argwhere(near) if first[i] <= second[j]]
    return np.array(found, np.int64).reshape(-1, 2)


def _walk(group: pd.DataFrame, percent: int, linked: Callable[[int, int], bool]) -> pd.DataFrame:
    sides, ids = group["side"].to_numpy(), group["id"].to_numpy()
    pairs = similar_pairs(_bitmaps(list(group["bits"])), group["n"].to_numpy(), percent, linked, sides if sides.max() > sides.min() else None)
    return pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})


def _possible_links(members: DataFrame, percent: int, partitions: int) -> DataFrame:
    """Links that connect, in each group, all sets between which the bitmaps allow a chain of links."""
    # Comparing takes far more time than its few bytes suggest, so the number of tasks is not left to their size.
    return members.repartition(partitions, "family", "i", "j").groupBy("family", "i", "j").applyInPandas(lambda group: _walk(group, percent, lambda a, b: True), "a long, b long")


def _link_families(members: DataFrame, width: int, percent: int, partitions: int) -> DataFrame:
    """Links inside each group of texts (columns ``family``, ``i``, ``j``, ``id``, ``side`` and ``text``)."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        sets = []
        for _, block in text_blocks(pa.array(group["text"], pa.string())):
            hashes, at = shingle_sets(block, width)
            sets += [hashes[a:b] for a, b in zip(at, at[1:])]

        def linked(a: int, b: int) -> bool:
            both = np.concatenate([sets[a], sets[b]])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            return 100 * common >= percent * (len(both) - common)

        return _walk(group.assign(bits=[_bitmap(x) for x in sets], n=[len(x) for x in sets]), percent, linked)

    return members.repartition(partitions, "family", "i", "j").groupBy("family", "i", "j").applyInPandas(run, "a long, b long")


def _deal(families: DataFrame, size: str, limit: int) -> DataFrame:
    """Groups (``family``, ``i``, ``j``) of at most about ``limit`` that bring every two members of a family together."""
    blocks = families.groupBy("family").agg(F.ceil(F.sum(size) / limit).cast("int").alias("blocks"))
    dealt = families.join(blocks, "family").withColumn("side", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    return (dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .withColumns({"i": F.least("side", "other"), "j": F.greatest("side", "other")}).drop("other", "blocks"))


def near_copies(docs: DataFrame, text: str = "text", id_col: str = "doc_id", width: int = 5, percent: int = 80) -> DataFrame:
    """Group texts that are linked, directly or in steps, by a Jaccard similarity of ``percent`` or more.

    A text's set holds its distinct runs of ``width`` words, A-Z in lower case; with fewer words, its whole
    sequence; a null text or one without words has an empty set and is linked with nothing. ``id_col`` holds
    distinct integers; rows with a null id are left out, rows that repeat an id are in one class.

    Returns ``id_col``, ``n_shingles`` and ``component_id``, the least id of the class.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits, partitions = cell_bits(size), max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PARTITION_BYTES)
    described = write_and_read(spark, _describe(docs, width, bits), run_location(spark, "shingle_sets"))
    heads = described.where("id IS NOT NULL").select("id", "set", "n")
    first = heads.where("n > 0").groupBy("set").agg(F.min("id").alias("id"), F.max("n").alias("n"))
    counts = spark.sparkContext.broadcast(_counts(described, bits))
    families = _families(_rare_shingles(docs.select("text"), width, percent, counts)).join(first, "set")
    bitmaps = described.where("row IS NULL").select("id", "bits").dropDuplicates(["id"])
    possible = connected_components(_possible_links(_deal(families.join(bitmaps, "id"), "n", FAMILY_SHINGLES), percent, partitions))
    likely = possible.select(F.col("node").alias("id"), F.col("component").alias("family")).join(first, "id")
    places = _deal(likely, "n", FAMILY_SHINGLES).groupBy("id").agg(F.collect_list(F.struct("family", "side", "i", "j")).alias("places"))
    members = docs.join(places, "id").dropDuplicates(["id"]).select("id", "text", F.explode("places").alias("p")).select("id", "text", "p.*")
    labels = connected_components(_link_families(members, width, percent, partitions))
    classes = first.join(labels, F.col("id") == F.col("node"), "left").select("set", F.coalesce("component", "id").alias("component_id"))
    return (heads.join(classes.withColumn("filled", F.lit(True)), (heads["set"] == classes["set"]) & (heads["n"] > 0), "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))

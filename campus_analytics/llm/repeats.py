"""Removal of long passages that repeat anywhere in a collection, by a column-wise suffix order.

A byte goes when some string of ``length`` bytes that covers it also starts at another place, in the same
text or in another one. Overlapping repeats count, and every string is judged on the input.

1. Every string of ``length`` bytes has an anchor: the leftmost of its ``gram``-byte pieces with the least hash.
   Equal strings have equal anchors at equal distances. Neighbouring strings with one anchor form a segment.
2. Segments whose anchor occurs once hold no repeat. Equal segments are counted, not compared.
3. Different segments with a common anchor are aligned at it and ordered column by column from the right:
   each round inserts one symbol per segment in front of its suffix and updates the order of the suffixes (a
   Burrows-Wheeler transform of the collection by position) and the common prefixes of neighbours. The
   columns are read one after another from a temporary file, so a task holds some 20 bytes per segment.
4. An anchor in very many different segments is compared in smaller groups. Its strings reach far either to the left
   or to the right of it; each segment is cut in two accordingly, and parts meet only if they agree on that side too.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from campus_analytics.llm.blocks import TextBlock, map_batches, mix, powers, prefix_hashes, span_hashes, text_blocks
from campus_analytics.session import run_location
from campus_analytics.sources.sinks import write_and_read

#: Bytes of the pieces that serve as anchors.
GRAM = 48

#: Different segments with one anchor that are compared as one group.
ANCHOR_SEGMENTS = 5_000

#: The lower half of a hash gives way to its position, so the leftmost of equal pieces is the least.
_PLACE = np.uint64((1 << 32) - 1)
_SPANS = ArrayType(ArrayType(LongType()))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each ``width`` neighbours."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[: len(values) - width + 1], before[width - 1 : len(values)])


def segments(block: TextBlock, length: int, gram: int = GRAM) -> dict[str, np.ndarray]:
    """Segments of a block: text, first start in the text, number of starts, anchor's distance and both hashes."""
    size, width = len(block.data), length - gram + 1
    if size < length:
        return {k: np.empty(0, np.int64) for k in ("row", "start", "starts", "lead", "anchor", "content")}
    prefix = prefix_hashes(block.data)
    hashes = mix((prefix[gram:] - prefix[:-gram]) * powers(size + 1)[1][: size - gram + 1])
    least = _sliding_min((hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), width)
    text = np.repeat(np.arange(len(block), dtype=np.int32), np.diff(block.offsets))
    inside = text[: size - length + 1] == text[length - 1 :]
    change = np.ones(len(least) + 1, bool)
    change[1:-1] = (least[1:] != least[:-1]) | ~inside[1:] | ~inside[:-1]
    first = np.flatnonzero(change[:-1] & inside)
    last = np.flatnonzero(change[1:] & inside)
    anchor = (least[first] & _PLACE).astype(np.int64)
    row = text[first].astype(np.int64)
    return {
        "row": row,
        "start": first - block.offsets[row],
        "starts": last - first + 1,
        "lead": anchor - first,
        "anchor": hashes[anchor].view(np.int64),
        "content": span_hashes(prefix, first, last + length).view(np.int64),
    }


def _find_segments(docs: DataFrame, length: int) -> DataFrame:
    """One row per segment of every text; ``_id`` and ``_text`` tell the row it comes from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = (batch.column(k).to_numpy() for k in (0, 1))
            for first, block in text_blocks(batch.column(2)):
                found = segments(block, length)
                row = found["row"] + first
                yield pa.RecordBatch.from_pydict({
                    "anchor": found["anchor"], "content": found["content"], "_id": ids[row], "_text": texts[row],
                    "start": found["start"], "starts": found["starts"].astype(np.int32), "lead": found["lead"].astype(np.int32),
                })

    return docs.mapInArrow(run, "anchor long, content long, _id long, _text long, start long, starts int, lead int")


def repeated_starts(columns: Iterator[np.ndarray], rows: int, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Order aligned texts column by column, from the last column to the first.

    Each column holds one symbol per text, 0 where the text has none; 0 equals no symbol, itself included. Yields, for runs of neighbouring columns
    at which a text starts a string of ``length`` symbols that another text has at the same column: the texts,
    and the first and last step (counted from the right) of their runs.
    """
    order, common = np.arange(rows), np.zeros(rows + 1, np.int32)
    since = np.full(rows, -1)
    step = -1
    for step, column in enumerate(columns):
        symbols = column[order]
        turn = np.argsort(symbols, kind="stable")
        ranked = symbols[turn]
        same = np.flatnonzero((ranked[1:] == ranked[:-1]) & (ranked[1:] > 0))
        # The common prefix of two texts is the least one between them in the old order, and the new symbol.
        grown = np.zeros(rows + 1, np.int32)
        if len(same):
            pairs = np.column_stack([turn[same] + 1, turn[same + 1] + 1]).ravel()
            grown[same + 1] = np.minimum(np.minimum.reduceat(common, pairs)[::2] + 1, length)
        order, common = order[turn], grown
        repeated = np.zeros(rows, bool)
        repeated[order] = (common[:-1] >= length) | (common[1:] >= length)
        ended = np.flatnonzero(~repeated & (since >= 0))
        if len(ended):
            yield ended, since[ended], np.full(len(ended), step - 1)
            since[ended] = -1
        since[repeated & (since < 0)] = step
    ended = np.flatnonzero(since >= 0)
    if len(ended):
        yield ended, since[ended], np.full(len(ended), step)


def _compare(segments_: DataFrame, length: int) -> DataFrame:
    """Repeated starts of different segments that meet in one partition, as ranges counted from the segment's start."""
    left = length - GRAM
    width = left + length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, contents, leads, strips, rows = [], [], [], [], 0
        with tempfile.TemporaryFile() as file:
            for batch in batches:
                if not batch.num_rows:
                    continue
                lead, skip = (batch.column(c).to_numpy().astype(np.int64) for c in ("lead", "skip"))
                for first, block in text_blocks(batch.column("bytes")):
                    table = np.zeros((width, len(block)), np.uint16)
                    sizes = np.diff(block.offsets)
                    text = np.repeat(np.arange(len(block)), sizes)
                    at = np.arange(len(block.data)) - block.offsets[text] + left + (skip - lead)[first + text]
                    table[at, text] = block.data.astype(np.uint16) + 1
                    strips.append((file.tell(), len(block)))
                    file.write(table.tobytes())
                    rows += len(block)
                anchors.append(batch.column("anchor").to_numpy())
                contents.append(batch.column("content").to_numpy())
                leads.append(lead)
            if not rows:
                return

            def columns() -> Iterator[np.ndarray]:
                for k in range(width - 1, -1, -1):
                    parts = []
                    for offset, n in strips:
                        file.seek(offset + 2 * k * n)
                        parts.append(np.frombuffer(file.read(2 * n), np.uint16))
                    yield np.concatenate(parts)

            anchor, content, lead = map(np.concatenate, (anchors, contents, leads))
            for text, first, last in repeated_starts(columns(), rows, length):
                shift = width - 1 - left + lead[text]
                yield pa.RecordBatch.from_pydict({"anchor": anchor[text], "content": content[text], "from": shift - last, "to": shift - first + 1})

    return segments_.mapInArrow(run, "anchor long, content long, from long, to long")


def _cut_segments(texts: DataFrame, length: int) -> DataFrame:
    """Bytes of the ``wanted`` segments of each text, with the ``group`` in which all their repeats meet.

    The segments of a ``crowded`` anchor become two parts: strings with at least half of their other bytes before the
    anchor, and the rest, which has at least half after it. ``skip`` tells where in its segment a part starts. Parts of
    one segment have less than ``length`` bytes in common, so they never pass for repeats of each other.
    """
    side = (length - GRAM + 1) // 2
    parts = f"""CASE WHEN w.crowded THEN filter(array(
        named_struct('skip', 0, 'n', least(w.starts, w.lead - {side - 1}), 'side', w.lead - {side}),
        named_struct('skip', greatest(0, w.lead - {side - 1}), 'n', w.starts - greatest(0, w.lead - {side - 1}), 'side', w.lead + {GRAM})
    ), p -> p.n > 0) ELSE array(named_struct('skip', 0, 'n', w.starts, 'side', cast(null AS int))) END"""
    return (texts.select("_bytes", F.explode("wanted").alias("w")).select("_bytes", "w", F.explode(F.expr(parts)).alias("p"))
            .select("w.anchor", "w.content", "w.lead", "p.skip", F.expr(f"substring(_bytes, cast(w.start + p.skip + 1 AS int), p.n + {length - 1})").alias("bytes"),
                    F.expr(f"xxhash64(w.anchor, substring(_bytes, cast(w.start + p.side + 1 AS int), {side}))").alias("group")))


def remove_repeats(docs: DataFrame, text: str = "text", id_col: str = "doc_id", length: int = 200) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers.

    Returns all rows and columns of ``docs`` and adds ``kept_bytes`` (binary, the bytes left, in order),
    ``n_bytes`` (bytes before) and ``removed`` (the removed runs as [start, end) pairs, in bytes). A null or
    short text loses nothing and a null counts as empty. A row that is given twice is two texts, so its
    long passages repeat. An input column named like an added one is replaced.
    """
    if length <= GRAM:
        raise ValueError(f"length must be over {GRAM}")
    spark = docs.sparkSession
    keyed = docs.select(F.xxhash64(F.col(id_col)).alias("_id"), F.xxhash64(F.col(text)).alias("_text"), F.coalesce(F.col(text), F.lit("")).alias("_whole"))
    found = _find_segments(keyed, length)
    shared = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    repeated = write_and_read(spark, found.join(shared, "anchor"), run_location(spark, "repeated_segments"))

    variants = repeated.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("_id", "_text", "start", "starts", "lead")).alias("at"))
    mixed = variants.groupBy("anchor").agg(F.min("content").alias("a"), F.max("content").alias("b"), (F.count("*") > ANCHOR_SEGMENTS).alias("crowded")).where("a <> b").select("anchor", "crowded")
    places = variants.join(mixed, "anchor").select("anchor", "content", "at.*", "crowded")
    wanted = places.groupBy("_id", "_text").agg(F.collect_list(F.struct("anchor", "content", "start", "starts", "lead", "crowded")).alias("wanted"))
    texts = keyed.join(wanted, ["_id", "_text"]).dropDuplicates(["_id", "_text"]).select(F.col("_whole").cast("binary").alias("_bytes"), "wanted")
    ranges = _compare(_cut_segments(texts, length).repartition("group"), length).groupBy("anchor", "content").agg(F.collect_list(F.array("from", "to")).alias("ranges"))
    whole = F.array(F.array(F.lit(0).cast("long"), F.col("at.starts").cast("long")))
    judged = (variants.join(ranges, ["anchor", "content"], "left")
              .select("anchor", "content", F.when(F.col("n") > 1, whole).otherwise(F.col("ranges")).alias("ranges")).where("ranges IS NOT NULL"))
    spans = (repeated.join(judged, ["anchor", "content"])
             .select("_id", "_text", F.expr(f"transform(ranges, r -> array(start + r[0], start + r[1] + {length - 1}))").alias("spans"))
             .groupBy("_id", "_text").agg(F.flatten(F.collect_list("spans")).alias("_spans")))
    rows = docs.withColumns({"_id": F.xxhash64(F.col(id_col)), "_text": F.xxhash64(F.col(text))})
    return _without_spans(rows.join(spans, ["_id", "_text"], "left").select(*[rows[c] for c in docs.columns], "_spans"), text, docs.columns)


def _without_spans(rows: DataFrame, text: str, columns: list[str]) -> DataFrame:
    def step(batch: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {"kept_bytes": [], "n_bytes": [], "removed": []}
        for value, spans in zip(batch.column(text), batch.column("_spans")):
            data = value.as_buffer().to_pybytes() if value.is_valid else b""
            merged: list[list[int]] = []
            for a, b in sorted(spans.as_py() or []):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(b, merged[-1][1])
                else:
                    merged.append([a, b])
            edges = [0, *(x for span in merged for x in span), len(data)]
            out["kept_bytes"].append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            out["n_bytes"].append(len(data))
            out["removed"].append(merged)
        return out

    return map_batches(rows, step, [StructField("kept_bytes", BinaryType()), StructField("n_bytes", LongType()), StructField("removed", _SPANS)], columns)

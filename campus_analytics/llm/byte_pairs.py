"""Byte-level byte-pair encoding and decoding by DuckDB queries inside each Spark task.

A text falls into words by a split pattern. A word begins as one token per byte, a row each. A recursive query joins
neighbouring rows with the table of merges and contracts the pair of least rank, the leftmost of equal ones, until no
pair of the word can be merged. Only words that a Python worker has not met yet are merged. Decoding looks up
the bytes of every id and aggregates them in order.
"""

from __future__ import annotations

import base64
import os

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField

from campus_analytics.llm.blocks import keep, map_batches, text_blocks

#: Short forms, letters, digits and signs with a space before them, and white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Distinct words whose ids a Python worker remembers, and bytes of text whose new words are merged in one query.
MAX_WORDS, QUERY_BYTES = 700_000, 8 << 20
#: Bytes of a word from which all equal pairs are contracted at once.
LONG_WORD = 64

_SPACE = r"(?:[\t-\r ]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80)".encode()
#: A space that neither begins nor ends its white space, so that the text can't be cut there.
_INNER_SPACE = regex.compile(_SPACE + b" " + _SPACE)
#: Stands before a word that has no space before it; never part of UTF-8.
_BARE = b"\xff"

#: One contraction per word and step.
_CONTRACT = """
WITH RECURSIVE tokens AS (
    SELECT *, false AS done FROM starts
    UNION ALL
    SELECT * FROM (
        WITH pairs AS (
            SELECT t.part, t.pos, t.id, t.after, m.made
            FROM (SELECT *, lead(id) OVER w AS following, lead(pos) OVER w AS after FROM tokens WHERE NOT done WINDOW w AS (PARTITION BY part ORDER BY pos)) t
            LEFT JOIN merges m ON m.first = t.id AND m.second = t.following),
        least AS (
            SELECT part, min(made::BIGINT << 32 | pos) AS pair, arg_min(after, made::BIGINT << 32 | pos) AS gone
            FROM pairs WHERE made IS NOT NULL GROUP BY part)
        SELECT part, pos, CASE WHEN pos = pair & 4294967295 THEN made ELSE id END, pair IS NULL
        FROM pairs LEFT JOIN least USING (part)
        WHERE gone IS NULL OR pos <> gone))
SELECT pos, id FROM tokens WHERE done ORDER BY pos
"""

#: All pairs that equal the least one at once, every second one where they overlap; just the leftmost one where the new
#: token could join a pair of lower rank.
_CONTRACT_EQUAL = """
WITH RECURSIVE tokens AS (
    SELECT *, false AS done FROM starts
    UNION ALL
    SELECT part, pos, CASE WHEN here THEN made ELSE id END, least IS NULL
    FROM (
        SELECT *, lag(here, 1, false) OVER (PARTITION BY part ORDER BY pos) AS gone
        FROM (
            SELECT *, coalesce(made = least >> 32 AND CASE WHEN reopens THEN pos = least & 4294967295
                ELSE (n - max(CASE WHEN made = least >> 32 THEN 0 ELSE n END) OVER (PARTITION BY part ORDER BY pos)) % 2 = 1 END, false) AS here
            FROM (
                SELECT t.*, m.made, m.reopens, min(m.made::BIGINT << 32 | t.pos) OVER (PARTITION BY t.part) AS least
                FROM (SELECT *, lead(id) OVER w AS following, row_number() OVER w AS n FROM tokens WHERE NOT done WINDOW w AS (PARTITION BY part ORDER BY pos)) t
                LEFT JOIN merges m ON m.first = t.id AND m.second = t.following)))
    WHERE NOT gone)
SELECT pos, id FROM tokens WHERE done ORDER BY pos
"""


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Tokens of a ``.tiktoken`` file and their ranks, which are their ids.

    ``path`` defaults to ``byte_bpe_multi_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Merges new words and remembers their ids; turns ids back into bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks, self.pattern, self.known = ranks, regex.compile(pattern), {}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        #: Byte pairs inside tokens; no merge ever spans another pair, so words are cut there.
        self.joined = np.zeros((256, 256), bool)
        merges = []
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                self.joined[token[k - 1], token[k]] = True
                if token[:k] in ranks and token[k:] in ranks:
                    merges.append((ranks[token[:k]], ranks[token[k:]], rank))
        first, second, made = np.array(merges, np.int32).reshape(-1, 3).T
        reopens = np.isin(made, np.concatenate([first[made < first], second[made < second]]))
        # In memory, without threads or files of its own.
        self.database = duckdb.connect(config={"threads": 1, "temp_directory": "", "memory_limit": "1GB"})
        self.database.register("given", pa.table({"first": first, "second": second, "made": made, "reopens": reopens}))
        self.database.execute("CREATE TABLE merges AS SELECT * FROM given")
        # A character per byte; the list counts from 1.
        self.database.register("given", pa.table({"id": pa.array(ranks.values(), pa.int32()), "piece": [t.decode("latin-1") for t in ranks]}))
        self.database.execute("SET VARIABLE pieces = (SELECT list(piece ORDER BY i) FROM range((SELECT max(id) + 1 FROM given)) r(i) LEFT JOIN given ON id = i)")

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, as little-endian 32-bit numbers."""
        out = [np.int32(self.ranks[w]).tobytes() if w in self.ranks else b"" for w in words]
        for query, low, high in ((_CONTRACT, 1, LONG_WORD), (_CONTRACT_EQUAL, LONG_WORD, np.inf)):
            rows = [k for k, w in enumerate(words) if not out[k] and low <= len(w) < high]
            if rows:
                data = np.frombuffer(b"".join(words[k] for k in rows), np.uint8)
                length = np.array([len(words[k]) for k in rows])
                ends = np.cumsum(length)
                cut = np.ones(len(data), bool)
                cut[1:] = ~self.joined[data[:-1], data[1:]]
                cut[ends[:-1]] = True
                self.database.register("starts", pa.table({"part": np.cumsum(cut, dtype=np.int32), "pos": np.arange(len(data), dtype=np.int32), "id": self.byte_ids[data]}))
                tokens = self.database.sql(query).to_arrow_table()
                ids = tokens.column("id").to_numpy().astype("<i4").tobytes()
                at = 4 * np.searchsorted(tokens.column("pos").to_numpy(), np.concatenate([[0], ends]))
                for k, a, b in zip(rows, at.tolist(), at[1:].tolist()):
                    out[k] = ids[a:b]
        return out

    def _parts(self, text: bytes) -> list[bytes]:
        """Words of a text by the pattern, under the names by which they are remembered."""
        words = [w.encode(errors="surrogateescape") for w in self.pattern.findall(text.decode(errors="surrogateescape"))]
        return [w[1:] if w[:1] == b" " else _BARE + w for w in words]

    def pieces(self, text: bytes) -> list[bytes]:
        """Cut a text before its spaces; each piece is named without that space."""
        if _INNER_SPACE.search(text):
            return self._parts(text)
        pieces = text.split(b" ")
        pieces[0] = _BARE + pieces[0]
        return pieces

    def learn(self, pieces: set[bytes]) -> None:
        """Remember the ids of new pieces and of the words in them."""
        # A piece of plain letters is one word.
        parts = {p: self._parts(p[1:] if p[:1] == _BARE else b" " + p) for p in pieces if not p.isalpha()}
        words = list((pieces - parts.keys()).union(*parts.values()).difference(self.known))
        self.known.update(zip(words, self.merge([w[1:] if w[:1] == _BARE else b" " + w for w in words])))
        self.known.update((p, b"".join(map(self.known.__getitem__, own))) for p, own in parts.items())

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text, as little-endian 32-bit numbers."""
        split = [self.pieces(t) for t in texts]
        found = [list(map(self.known.get, pieces)) for pieces in split]
        new = {p for pieces, ids in zip(split, found) for p, i in zip(pieces, ids) if i is None}
        if len(self.known) + len(new) > MAX_WORDS:
            self.known.clear()
        self.learn(new)
        return [b"".join([self.known[p] if i is None else i for p, i in zip(pieces, ids)]) for pieces, ids in zip(split, found)]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """Bytes that each row of ids stands for."""
        ends = pa.array(np.cumsum([0, *map(len, ids)]) // 4, pa.int32())
        lists = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), "<i4") + 1))
        self.database.register("encoded", pa.table({"row": np.arange(len(ids)), "ids": lists}))
        texts = self.database.sql("SELECT list_aggregate(list_select(getvariable('pieces'), ids), 'string_agg', '') AS text FROM encoded ORDER BY row").to_arrow_table()
        return [(t or "").encode("latin-1") for t in texts.column("text").to_pylist()]


def _codec(ranks: str | None, pattern: str = SPLIT) -> Codec:
    return keep((__name__, ranks, pattern), lambda: Codec(load_ranks(ranks), pattern))


def encode(docs: DataFrame, text: str = "text", ranks: str | None = None, pattern: str = SPLIT, columns: list[str] | None = None, decoded: bool = False) -> DataFrame:
    """Add ``ids`` (binary, little-endian 32-bit numbers) to every row: the byte-pair encoding of its text.

    A null text counts as empty and has no ids. There are no special tokens: their strings are ordinary text. Bytes
    that are not UTF-8 count as signs. ``ranks`` is a ``.tiktoken`` file with a token for every byte
    (see ``load_ranks``). ``columns`` names the input columns to return (all by default). ``decoded`` also adds what
    ``decode`` would, in the same pass. Input columns of these names are replaced.
    """
    def step(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        codec, ids, back = _codec(ranks, pattern), [], []
        for _, block in text_blocks(batch.column(batch.schema.get_field_index(text)), QUERY_BYTES):
            found = codec.encode(block.texts())
            ids.append(pa.array(found, pa.binary()))
            if decoded:
                back.append(pa.array(codec.decode(found), pa.binary()))
        return {"ids": pa.concat_arrays(ids)} | ({"decoded": pa.concat_arrays(back)} if decoded else {})

    return map_batches(docs, step, [StructField(c, BinaryType()) for c in ["ids", "decoded"][: 1 + decoded]], columns)


def decode(encoded: DataFrame, ids: str = "ids", ranks: str | None = None, columns: list[str] | None = None) -> DataFrame:
    """Add ``decoded`` (binary) to every row: the bytes that its ids stand for.

    Null ids count as none and give no bytes. ``ids`` names a column as ``encode`` returns it; ``ranks`` and ``columns``
    are as there.
    """
    def step(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        blocks = text_blocks(batch.column(batch.schema.get_field_index(ids)), QUERY_BYTES)
        return {"decoded": pa.concat_arrays([pa.array(_codec(ranks).decode(block.texts()), pa.binary()) for _, block in blocks])}

    return map_batches(encoded, step, [StructField("decoded", BinaryType())], columns)

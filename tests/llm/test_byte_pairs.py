"""Byte-pair encoding against a public implementation, and decoding as an exact round trip."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from campus_analytics.llm import byte_pairs, queries

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Odd texts made up for the test: blanks of all kinds, control characters, long words, marks of special tokens.
ODD = [None, "", " ", "   a", "a  b \n\n c ", "a\x1cb \x1c I'LL it's we'll", "\u3000 \u3000x \xa0 y", "z" * 5000, " " * 3000 + "x", "word " * 9000,
       "<|endoftext|> İ é 日本語", "=-" * 400, "\x00a \x00", "١٢٣ ²½ 5th", "a", "a"]


@pytest.fixture(scope="module")
def reference() -> tiktoken.Encoding:
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_pairs.load_ranks(), special_tokens={})


def test_ids_and_bytes_match(spark, reference):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3000))]
    texts += ["".join(rng.choices("ab'stl 19.,\n\té", k=rng.randint(1, 200))) for _ in range(300)]
    docs = spark.createDataFrame([(k, t, "mine") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = byte_pairs.decode(byte_pairs.encode(docs)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == reference.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()


def test_bytes_that_are_no_text_survive(spark):
    docs = spark.range(1).select(F.expr("CAST(X'61FF20C3' AS STRING)").alias("text"))
    assert bytes(byte_pairs.decode(byte_pairs.encode(docs)).first().decoded) == b"a\xff \xc3"


def test_query_digests(spark, reference, tmp_path):
    texts = dict(enumerate(ODD))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for row in queries.document_token_ids(spark, str(tmp_path)).collect():
        text = texts[row.doc_id] or ""
        ids = np.array(reference.encode_ordinary(text), "<u4")
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


def test_no_rows(spark):
    assert byte_pairs.decode(byte_pairs.encode(spark.createDataFrame([], "text string"))).count() == 0

"""Jobs over the text tables: each takes ``(spark, root)``, where ``root`` holds one Parquet file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from campus_analytics.llm import byte_pairs, impact_search, language, mixing, near_copies, packing, quality, repeats, token_counts, url_filter
from campus_analytics.session import run_location
from campus_analytics.sources.sinks import write_and_read


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and unigram tokens of every document, to size a corpus before it is trained on."""
    return token_counts.count_tokens(_table(spark, root, "documents").select("doc_id", "text"), columns=["doc_id"])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it.

    ``base_failed`` marks texts under 50 words, or with over half their words in repeated runs of three.
    """
    measures = (quality.n_words, quality.word_chars, quality.n_symbols, quality.n_dup_lines, quality.n_repeat_words)
    judged = quality.judge_quality(_table(spark, root, "documents").select("doc_id", "text"), report=measures, columns=["doc_id"])
    return judged.select("doc_id", *(m.__name__ for m in measures), F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words").alias("base_failed"), "kept")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors by inner product for every hundredth vector."""
    vectors = _table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), impact_search.quantise(F.col("embedding")).alias("vector"))
    return impact_search.top_k(vectors, vectors.where("id % 100 = 0")).withColumnRenamed("id", "vec_id")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens, with its ids' checksum."""
    pieces = packing.pack(_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address may be used, by rule or by its aliases."""
    pages = _table(spark, root, "pages")
    return url_filter.judge_urls(pages, url_filter.page_aliases(pages))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones; the rest measure accuracy."""
    docs = _table(spark, root, "documents")
    samples = language.learn_samples(docs.where(~language.held_out()))
    found = language.identify_language(docs.select("doc_id", "text"), samples, columns=["doc_id"])
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that also start elsewhere."""
    left = repeats.remove_repeats(_table(spark, root, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def document_families(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by 90% of their runs of three words, under the least id of each group."""
    return near_copies.near_copies(_table(spark, root, "documents"), width=3, percent=90)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix takes of every document, so that sources weigh 5, 2 and 1 in turn."""
    sized = mixing.count_words(_table(spark, root, "documents").select("doc_id", "source", "text"), columns=["doc_id", "source"])
    docs = write_and_read(spark, sized, run_location(spark, "document_sizes"))
    sizes = {r["source"]: r["size"] for r in docs.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = mixing.weighted_targets(sizes, (5, 2, 1), 3)
    mixed = mixing.mix(docs, {"source": targets})
    labels = spark.createDataFrame([(s, n, targets[s]) for s, n in sizes.items()], "source string, source_size long, target double")
    return (mixed.join(labels, mixed["source"].eqNullSafe(labels["source"]), "left")
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("_copies")).alias("taken")))


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Byte-pair tokens of every document: how many, a digest of the ids, and one of the bytes that they decode to."""
    encoded = byte_pairs.encode(_table(spark, root, "documents").select("doc_id", "text"), columns=["doc_id"], decoded=True)
    return encoded.select("doc_id", F.expr("octet_length(ids) DIV 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

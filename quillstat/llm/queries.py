"""The operators applied to the tables of a folder, with results in digest form."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.llm import (
    decontaminate, jaccard_join, main_text, packing, passage_graph, personal_data, quality, repeated_lines, suffixes,
    token_alignment, toxicity, vector_search,
)
from quillstat.llm.tables import fold, read


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labels."""
    docs = read(spark, folder, "documents")
    model = quality.learn(docs, read(spark, folder, "labels"), fold("doc_id", 3) != 1)
    return _judged(quality.score_quality(docs.select("doc_id", "text"), model), "quality_score", fold("doc_id", 3) == 1)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and toxic passages of every document, learnt from four fifths of the labels."""
    docs = read(spark, folder, "documents")
    model = toxicity.learn(docs, read(spark, folder, "labels"), fold("doc_id", 5) != 0)
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return _judged(scored, "toxicity_score", fold("doc_id", 5) == 0, "toxic_passages")


def _judged(scored: DataFrame, score: str, held_out, *more: str) -> DataFrame:
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col(score).alias("score"), (F.col(score) >= 0.5).cast("int").alias("predicted"), *more
    )


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' token pieces in sequences of at most 2048 tokens."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    pieces = packing.token_pieces(docs, tokenizer_file())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page with its length in characters."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data.find_personal_data(read(spark, folder, "documents").select("doc_id", "text"))

    def joined(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("plain_spans"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = vector_search.whole_vectors(read(spark, folder, "embeddings"), "embedding", 256)
    return vector_search.highest_products(vectors, F.col("vec_id") % 50 == 0)


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return decontaminate.find_leaks(docs, read(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return jaccard_join.link_similar(read(spark, folder, "documents").select("doc_id", "text"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats, and a digest of the words that do not."""
    kept = passage_graph.remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def passages_shared(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages of 50 words or more that occur more than once, and where."""
    return suffixes.repeated_passages(read(spark, folder, "documents").select("doc_id", "text"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document others share, and a digest of the lines that stay."""
    kept = repeated_lines.remove_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two public tokenizers' tokens of every document fall together, and how common their pairs are."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = token_alignment.align_tokens(read(spark, folder, "documents").select("doc_id", "text"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    scored = token_alignment.score_links(aligned.withColumn("groups", digest))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))

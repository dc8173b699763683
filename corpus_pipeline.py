"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept, and its result is written as Parquet in
the session's shared folder and read again, so a lost executor never costs more than a stage.
All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.llm import decontaminate, jaccard_join, packing, personal_data, quality
from quillstat.llm.queries import tokenizer_file
from quillstat.llm.tables import read, stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier learnt from the quality labels accepts."""
    model = quality.learn(read(spark, folder, "documents"), read(spark, folder, "labels"), F.lit(True))
    return quality.score_quality(docs, model).filter("quality_score >= 0.5").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones; rows are told apart by id and text, so that
    missing and repeated ids do no harm."""
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = jaccard_join.link_similar(keyed.select("_row", "text"), id_column="_row")
    others = groups.filter("_row <> component_id").select("_row").distinct()
    return keyed.join(others, "_row", "left_anti").dropDuplicates(["_row"]).select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.without_leaks(docs, read(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = personal_data.find_personal_data(docs).withColumn("text", F.col("masked_text"))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The places of the documents' token pieces in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(docs.select("doc_id", "text"), tokenizer_file())
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_leaked),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

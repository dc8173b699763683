"""Benchmark items found inside documents, with DataFrame functions only.

A short item inside a long document has a tiny Jaccard similarity but a high containment: most
of its word shingles occur in the document. Items are partitioned by size and each gets a
MinHash sketch, its smallest shingle hashes, of a length that suits its partition. An item that
is contained to the wanted degree has nearly surely one of them among the document's shingles,
whatever the document's length. Such candidates are verified on all shingles of both texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstat.llm.tables import small, stored, text_key

def words(text: str) -> Column:
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _runs(items: Column, size: int, join) -> Column:
    """join(run) of every ``size`` neighbours in an array, or of the whole if it is shorter; null
    for an empty array. The array is bound to a variable, so that it is computed once per row."""

    def of(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(array) - size + 1, F.lit(1)))
        return F.when(F.size(array) > 0, F.transform(starts, lambda i: join(F.slice(array, i, size))))

    return F.transform(F.array(items), of)[0]


def shingle_hashes(df: DataFrame, text: str, size: int) -> DataFrame:
    """Replace the text by ``hashes``, one of each shingle; null without words."""
    return df.withColumn("hashes", _runs(F.transform(words(text), lambda w: F.xxhash64(w)), size, F.xxhash64)).drop(text)


def sketches(items: DataFrame, size: int, percent: int, miss: float) -> DataFrame:
    """Rows (hash, item_key) of the items' MinHash sketches.

    Sizes are partitioned by powers of two. In a partition whose smallest item has m shingles,
    b hashes of an item all miss a document that contains ``percent`` of it with a probability
    below (1 - percent / 100) ** b; b is the least number that keeps this below ``miss``, and all
    shingles are used where there are no more.
    """
    least = math.ceil(math.log(miss) / math.log(1 - percent / 100)) if percent < 100 else 1
    sets = shingle_hashes(items, "text", size).withColumn("hashes", F.array_sort(F.array_distinct("hashes")))
    sized = sets.withColumn("n", F.size("hashes")).withColumn("part", F.floor(F.log2("n")))
    length = F.when(F.col("part") <= math.log2(least), F.col("n")).otherwise(least)
    return sized.select("item_key", F.explode(F.slice("hashes", 1, length.cast("int"))).alias("hash"))


def find_leaks(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", size: int = 5, percent: int = 75, miss: float = 1e-4
) -> DataFrame:
    """Pairs of documents and benchmark items of which they contain ``percent`` % or more.

    Returns the documents' columns but the text, then ``item_id``, ``n_item`` (distinct shingles
    of ``size`` words of the item), ``n_shared`` and ``containment``. Items and documents
    without text match nothing; repeated rows on either side each give their own pairs.
    """
    source = docs.drop("text_key", item_id, "n_item", "n_shared", "containment").withColumn("text_key", text_key(text))
    texts = source.select("text_key", F.col(text).alias("text")).filter("text_key IS NOT NULL")
    tests = stored(items.select(F.col(item_id).alias("item_id"), F.col("text")).withColumn("item_key", text_key("text")).filter("item_key IS NOT NULL"), "items")
    unique = tests.groupBy("item_key").agg(F.any_value("text").alias("text"))
    sketch = small(stored(sketches(unique, size, percent, miss), "sketches"))
    rows = shingle_hashes(texts, "text", size).select("text_key", F.explode("hashes").alias("hash"))
    met = rows.join(sketch, "hash")
    pairs = stored(met.select("text_key", "item_key").distinct(), "leak-candidates")

    def strings(df: DataFrame) -> DataFrame:
        return df.withColumn("shingles", F.array_distinct(_runs(words("text"), size, lambda run: F.array_join(run, " ")))).drop("text")

    keys = small(stored(pairs.select("text_key").distinct(), "leak-texts"))
    found = strings(texts.join(keys, "text_key").groupBy("text_key").agg(F.any_value("text").alias("text")))
    wanted = strings(unique).withColumnRenamed("shingles", "wanted")
    both = pairs.join(found, "text_key").join(wanted, "item_key")
    counted = both.select("text_key", "item_key", F.size("wanted").alias("n_item"), F.size(F.array_intersect("wanted", "shingles")).alias("n_shared"))
    leaks = counted.filter(F.lit(100) * F.col("n_shared") >= F.lit(percent) * F.col("n_item"))
    named = leaks.join(tests.select("item_key", F.col("item_id").alias(item_id)), "item_key")
    result = source.drop(text).join(named, "text_key")
    return result.withColumn("containment", F.col("n_shared") / F.col("n_item")).drop("text_key", "item_key")


def without_leaks(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that contain no benchmark item, as :func:`find_leaks` finds them."""
    keyed = docs.withColumn("_key", text_key(text))
    leaks = find_leaks(keyed.select("_key", text), items, text, **options).select("_key").distinct()
    return keyed.join(leaks, "_key", "left_anti").select(*docs.columns)

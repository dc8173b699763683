"""quillstat: DataFrame operators and analysis jobs for cleaning and studying tabular data on Spark.

Subpackages
-----------
sources    reading and writing tables (Parquet, CSV folders, versioned outputs, views)
functions  Column expressions: typed parsing of text, ratios, address and date splitting
operators  DataFrame -> DataFrame building blocks: filters, imputation, deduplication,
           running totals, grouped measures, baskets, correlation and bootstrap statistics
plans      the five analyses (epidemic, housing, sales, film, clinic) built from the operators
streaming  incremental and streaming forms of the analyses, with checkpointed state
"""

__version__ = "0.1.0"

"""Retail sales over order export lines (``order_lines``: one row per line of the monthly
export files, all fields as exported text).

Cleaning drops blank lines and repeated header lines, types the fields once and derives
month, revenue, city, hour and minute. Roll-ups by month, city, hour and product follow,
then baskets: each multi-line order's products in file order (source file, then line
number), and counts of the products bought together, by position within the order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstat.functions import city_label, decimal_text, month_prefix, parse_month_day_year_time, parse_timestamp, whole_number
from quillstat.operators.aggregate import group_sum, most_common
from quillstat.operators.baskets import combination_counts, join_present, ordered_items
from quillstat.operators.filters import drop_blank_rows, drop_header_rows, rows_with_nulls
from quillstat.operators.heavy_hitters import frequent_items
from quillstat.session import work_dir
from quillstat.sources import read_table, table_path, write_version
from quillstat.sources.tables import is_inside
from quillstat.sources.csv_files import read_csv_folder, read_csv_table, write_csv_table

DATA_FIELDS = ["order_id", "product", "quantity_ordered", "price_each", "order_date", "purchase_address"]
ORDER = ["source_file", "line_no"]

LINES_SCHEMA = T.StructType(
    [*[T.StructField(c, T.StringType()) for c in DATA_FIELDS], T.StructField("source_file", T.StringType()),
     T.StructField("line_no", T.LongType())]
)

# Repeated header lines are found by the order date starting with this text.
HEADER_PREFIX = "Or"
# Ways in which the exporting tool has written the order time.
ORDER_TIME_PATTERNS = ("MM/dd/yy HH:mm", "yyyy-MM-dd HH:mm")
TOP_K = 10
# Baskets with more items than this are counted without gathering them (see operators.baskets).
MAX_ENUMERATED_BASKET = 64
# Counters kept per partition by the approximate pair counter; error <= total / (capacity + 1).
APPROX_CAPACITY = 2000


def read_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_lines", LINES_SCHEMA)


# ------------------------------------------------------------------ cleaning


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop blank and header lines, type fields and derive month, revenue, city, hour, minute."""
    kept = drop_header_rows(drop_blank_rows(lines, DATA_FIELDS), "order_date", HEADER_PREFIX)
    quantity = whole_number("quantity_ordered")
    price = decimal_text("price_each", 12, 2)
    stamp = parse_month_day_year_time("order_date")
    typed = kept.select(
        "order_id",
        "product",
        quantity.alias("quantity_ordered"),
        price.alias("price_each"),
        stamp.alias("order_date"),
        "purchase_address",
        month_prefix("order_date").alias("month"),
        "source_file",
        "line_no",
    )
    return typed.select(
        "order_id",
        "product",
        "quantity_ordered",
        "price_each",
        "order_date",
        "purchase_address",
        "month",
        (F.col("quantity_ordered") * F.col("price_each")).try_cast("decimal(22,2)").alias("revenue"),
        city_label("purchase_address").alias("city"),
        F.hour("order_date").alias("hour"),
        F.minute("order_date").alias("minute"),
        "source_file",
        "line_no",
    )


def order_times(lines: DataFrame, patterns: Sequence[str] = ORDER_TIME_PATTERNS) -> DataFrame:
    """The order time of every line that states one, as text and read under the declared
    ``patterns``; text that fits none of them, such as repeated headers, gives null."""
    dated = lines.where(F.col("order_date").isNotNull())
    return dated.select("source_file", "line_no", F.col("order_date").alias("date_text"), parse_timestamp("order_date", patterns).alias("order_date"))


def rows_with_missing(lines: DataFrame) -> DataFrame:
    """Raw lines with at least one null data field, blank lines included."""
    return rows_with_nulls(lines, DATA_FIELDS)


# ------------------------------------------------------------------ roll-ups


def by_month(clean: DataFrame) -> DataFrame:
    """Sums of every numeric column per month number (years merged)."""
    cols = ["quantity_ordered", "price_each", "revenue", "hour", "minute"]
    return group_sum(clean, ["month"], cols, zero_if_empty=True, drop_null_keys=True).orderBy("month")


def by_city(clean: DataFrame) -> DataFrame:
    """Sums of every numeric column per city label."""
    cols = ["quantity_ordered", "price_each", "month", "revenue", "hour", "minute"]
    return group_sum(clean, ["city"], cols, zero_if_empty=True, drop_null_keys=True).orderBy("city")


def by_hour(clean: DataFrame) -> DataFrame:
    """Order lines (with an order id) per hour of day."""
    return (
        clean.where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.count("order_id").alias("line_count"))
        .orderBy("hour")
    )


def product_summary(clean: DataFrame) -> DataFrame:
    """One row per product: lines, quantity, revenue and mean price; every product roll-up reads it."""
    return (
        clean.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.coalesce(F.sum("quantity_ordered"), F.lit(0).cast("bigint")).alias("quantity_ordered"),
            F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(22,2)")).alias("revenue"),
            # Exact decimal sum over the count, in double (a decimal average keeps only 6 places).
            F.try_divide(F.sum("price_each").cast("double"), F.count("price_each")).alias("mean_price"),
        )
    )


def price_list(clean: DataFrame) -> DataFrame:
    return product_summary(clean).select("product", "mean_price").orderBy("product")


def products_by_quantity(clean: DataFrame) -> DataFrame:
    return product_summary(clean).select("product", "quantity_ordered", "revenue").orderBy(
        F.desc("quantity_ordered"), "product"
    )


def products_by_revenue(clean: DataFrame) -> DataFrame:
    return product_summary(clean).select("product", "quantity_ordered", "revenue").orderBy(
        F.desc("revenue"), "product"
    )


def price_vs_quantity(clean: DataFrame) -> DataFrame:
    return product_summary(clean).select("product", "quantity_ordered", "mean_price").orderBy("product")


# ------------------------------------------------------------------ baskets


def _order_lines(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("order_id").isNotNull()).select("order_id", "product", *ORDER)


def baskets(clean: DataFrame) -> DataFrame:
    """One row per order with two or more lines: its products joined with ',' in file order."""
    items = ordered_items(_order_lines(clean), "order_id", "product", ORDER)
    return items.where(F.col("n_lines") >= 2).select(
        "order_id", join_present(F.col("items"), ",").alias("products"), F.col("n_lines").cast("bigint").alias("n_lines")
    )


def _combination_counts(clean: DataFrame, k: int) -> DataFrame:
    counts = combination_counts(
        _order_lines(clean), "order_id", "product", ORDER, k, min_lines=2, max_enumerated=MAX_ENUMERATED_BASKET
    )
    names = [f"p{i}" for i in range(1, k + 1)]
    return counts.select(*[F.col(p).alias(f"product_{i}") for i, p in enumerate(names, 1)], "n")


def pair_counts(clean: DataFrame) -> DataFrame:
    """Occurrences of every ordered product pair (positions i < j) over all baskets."""
    return _combination_counts(clean, 2)


def top_pairs(clean: DataFrame, k: int = TOP_K) -> DataFrame:
    return most_common(pair_counts(clean), "n", ["product_1", "product_2"], k)


def top_triples(clean: DataFrame, k: int = TOP_K) -> DataFrame:
    return most_common(_combination_counts(clean, 3), "n", ["product_1", "product_2", "product_3"], k)


def top_pairs_approx(clean: DataFrame, k: int = TOP_K, capacity: int = APPROX_CAPACITY) -> DataFrame:
    """Approximate top pairs: Misra-Gries estimates within total / (capacity + 1) of exact.

    Pairs of ordinary baskets are streamed into per-partition summaries one occurrence at a
    time; baskets above the enumeration limit contribute their exact per-basket pair counts
    as weights, so no basket is ever expanded into all its pairs.
    """
    from quillstat.operators.baskets import large_basket_pair_weights, small_basket_pairs

    lines = _order_lines(clean)
    small = small_basket_pairs(lines, "order_id", "product", ORDER, MAX_ENUMERATED_BASKET).withColumn(
        "_w", F.lit(1).cast("bigint")
    )
    large = large_basket_pair_weights(lines, "order_id", "product", ORDER, MAX_ENUMERATED_BASKET)
    estimates = frequent_items(small.unionByName(large), ["p1", "p2"], weight="_w", capacity=capacity)
    return most_common(
        estimates.select(F.col("p1").alias("product_1"), F.col("p2").alias("product_2"), "n"),
        "n",
        ["product_1", "product_2"],
        k,
    )


def pair_lift(clean: DataFrame) -> DataFrame:
    """How much more often two products share an order than chance would have it.

    An order is the set of products under its id. ``lift`` is the number of orders with both over
    the number expected if the products were independent, and ``confidence_1`` and ``confidence_2``
    are the shares of either product's orders that hold the other too.
    """
    held = clean.where(F.col("order_id").isNotNull() & F.col("product").isNotNull()).select("order_id", "product").distinct()
    total = held.select(F.count_distinct("order_id")).scalar()
    orders = held.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    first, second = (held.select("order_id", F.col("product").alias(f"product_{i}")) for i in (1, 2))
    pairs = first.join(second, "order_id").where("product_1 < product_2").groupBy("product_1", "product_2").agg(F.count(F.lit(1)).alias("n_orders"))
    for i in (1, 2):
        pairs = pairs.join(orders.select(F.col("product").alias(f"product_{i}"), F.col("n").alias(f"_n{i}")), f"product_{i}")
    n, n1, n2 = (F.col(c).cast("double") for c in ("n_orders", "_n1", "_n2"))
    return pairs.select("product_1", "product_2", "n_orders", (n / n1).alias("confidence_1"), (n / n2).alias("confidence_2"), (n * total / (n1 * n2)).alias("lift"))


# ------------------------------------------------------------------ jobs


def sales_report(spark: SparkSession, source: str, output: str) -> DataFrame:
    """The whole sales study: clean the export lines of all months, write the clean table and every
    roll-up as versions under ``output``, and return the study's findings.

    A finding is the best month, city, hour or product, the most common pair, or how product price
    and quantity go together (a correlation), with its ``value``. Among equals the lowest number or
    first text counts; without rows, answer and value are null.
    """
    out = output.rstrip("/")
    cleaned = sales_clean(spark, source, f"{out}/clean")
    rollups = {
        "by_month": by_month, "by_city": by_city, "by_hour": by_hour, "price_list": price_list, "products_by_quantity": products_by_quantity,
        "products_by_revenue": products_by_revenue, "price_vs_quantity": price_vs_quantity, "baskets": baskets, "top_pairs": top_pairs, "top_triples": top_triples,
    }
    written = {name: spark.read.parquet(write_version(rollup(cleaned), f"{out}/{name}")) for name, rollup in rollups.items()}

    def best(finding: str, rollup: str, value: str, *names: str) -> DataFrame:
        top = F.min(F.when(F.col(value).isNotNull(), F.struct((-F.col(value)).alias("_less"), *names)))
        answer = F.concat_ws(" + ", *[F.col("_top")[n].cast("string") for n in names])
        return written[rollup].agg(top.alias("_top")).select(
            F.lit(finding).alias("finding"), F.when(F.col("_top").isNotNull(), answer).alias("answer"), (-F.col("_top._less")).cast("double").alias("value"))

    together = F.nanvl(F.corr("mean_price", F.col("quantity_ordered").cast("double")), F.lit(None))
    findings = [
        best("month", "by_month", "revenue", "month"),
        best("city", "by_city", "revenue", "city"),
        best("hour", "by_hour", "line_count", "hour"),
        best("best_seller", "products_by_quantity", "quantity_ordered", "product"),
        best("top_earner", "products_by_revenue", "revenue", "product"),
        best("pair", "top_pairs", "n", "product_1", "product_2"),
        written["price_vs_quantity"].agg(together.alias("value")).select(F.lit("price_vs_quantity").alias("finding"), F.lit(None).cast("string").alias("answer"), "value"),
    ]
    return reduce(DataFrame.unionByName, findings)


def sales_clean(spark: SparkSession, source: str, output: str) -> DataFrame:
    """The cleaning job: read ``order_lines`` under ``source``, write the clean table as a new
    version under ``output`` (never inside its input) and return it."""
    if is_inside(output, table_path(source, "order_lines")):
        raise ValueError("the clean table must not be written inside its input")
    return spark.read.parquet(write_version(clean_lines(read_lines(spark, source)), output))


MERGED_SCHEMA = LINES_SCHEMA


def merge_export_files(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Read every export CSV file of ``folder`` in one pass (columns aligned by header name),
    write the merged lines as one CSV table under ``output`` and read it back.

    ``output`` must lie outside ``folder``, so a rerun never reads its own output; each run
    writes a new version, so reruns replace rather than double the rows.
    """
    if output.rstrip("/").startswith(folder.rstrip("/") + "/") or output.rstrip("/") == folder.rstrip("/"):
        raise ValueError("the merged file must be written outside the input folder")
    merged = read_csv_folder(spark, folder, DATA_FIELDS)
    write_csv_table(merged, output)
    return read_csv_table(spark, output, MERGED_SCHEMA)


# ------------------------------------------------------------------ entry points (spark, folder)


def _clean(spark: SparkSession, base: str) -> DataFrame:
    return clean_lines(read_lines(spark, base))


def run_clean(spark: SparkSession, base: str) -> DataFrame:
    return sales_clean(spark, base, work_dir(spark, "sales_clean"))


def run_rows_with_missing(spark: SparkSession, base: str) -> DataFrame:
    return rows_with_missing(read_lines(spark, base))


def run_pair_lift(spark: SparkSession, base: str) -> DataFrame:
    return pair_lift(_clean(spark, base))


def run_sales_report(spark: SparkSession, base: str) -> DataFrame:
    return sales_report(spark, base, work_dir(spark, "sales_report"))


def run_by_month(spark: SparkSession, base: str) -> DataFrame:
    return by_month(_clean(spark, base))


def run_by_city(spark: SparkSession, base: str) -> DataFrame:
    return by_city(_clean(spark, base))


def run_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return by_hour(_clean(spark, base))


def run_price_list(spark: SparkSession, base: str) -> DataFrame:
    return price_list(_clean(spark, base))


def run_products_by_quantity(spark: SparkSession, base: str) -> DataFrame:
    return products_by_quantity(_clean(spark, base))


def run_products_by_revenue(spark: SparkSession, base: str) -> DataFrame:
    return products_by_revenue(_clean(spark, base))


def run_price_vs_quantity(spark: SparkSession, base: str) -> DataFrame:
    return price_vs_quantity(_clean(spark, base))


def run_product_summary(spark: SparkSession, base: str) -> DataFrame:
    return product_summary(_clean(spark, base)).orderBy("product")


def run_baskets(spark: SparkSession, base: str) -> DataFrame:
    return baskets(_clean(spark, base))


def run_pair_counts(spark: SparkSession, base: str) -> DataFrame:
    return pair_counts(_clean(spark, base))


def run_top_pairs(spark: SparkSession, base: str) -> DataFrame:
    return top_pairs(_clean(spark, base))


def run_top_triples(spark: SparkSession, base: str) -> DataFrame:
    return top_triples(_clean(spark, base))


def run_top_pairs_approx(spark: SparkSession, base: str) -> DataFrame:
    return top_pairs_approx(_clean(spark, base))


# ------------------------------------------------------------------ reference SQL (DuckDB)

_CLEAN_CTE = r"""
WITH kept AS (
  SELECT * FROM order_lines
  WHERE NOT (order_id IS NULL AND product IS NULL AND quantity_ordered IS NULL AND price_each IS NULL
             AND order_date IS NULL AND purchase_address IS NULL)
    AND (order_date IS NULL OR substr(order_date, 1, 2) <> 'Or')
), typed AS (
  SELECT order_id, product,
         CASE WHEN regexp_full_match(trim(quantity_ordered, ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(quantity_ordered, ' ') AS BIGINT) END AS quantity_ordered,
         TRY_CAST(trim(price_each, ' ') AS DECIMAL(12,2)) AS price_each,
         CASE WHEN regexp_full_match(trim(order_date, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}')
              THEN try_strptime('20' || substr(trim(order_date, ' '), 7, 2) || '-' || substr(trim(order_date, ' '), 1, 5)
                                || substr(trim(order_date, ' '), 9), '%Y-%m/%d %H:%M') END AS order_date,
         purchase_address,
         CASE WHEN regexp_full_match(substr(order_date, 1, 2), '[0-9]+') THEN CAST(substr(order_date, 1, 2) AS INTEGER) END AS month,
         CASE WHEN len(string_split(purchase_address, ',')) >= 3
              THEN string_split(purchase_address, ',')[2] || ' ' || string_split(ltrim(string_split(purchase_address, ',')[3], ' '), ' ')[1]
         END AS city,
         source_file, line_no
  FROM kept
), clean AS (
  SELECT order_id, product, quantity_ordered, price_each, order_date, purchase_address, month,
         TRY_CAST(quantity_ordered * price_each AS DECIMAL(22,2)) AS revenue, city,
         CAST(hour(order_date) AS INTEGER) AS hour, CAST(minute(order_date) AS INTEGER) AS minute,
         source_file, line_no
  FROM typed
)
"""

CLEAN_SQL = _CLEAN_CTE + "SELECT * FROM clean"

ROWS_WITH_MISSING_SQL = """
SELECT * FROM order_lines
WHERE order_id IS NULL OR product IS NULL OR quantity_ordered IS NULL OR price_each IS NULL
   OR order_date IS NULL OR purchase_address IS NULL
"""

BY_MONTH_SQL = (
    _CLEAN_CTE
    + """SELECT month, CAST(COALESCE(SUM(quantity_ordered), 0) AS BIGINT) AS quantity_ordered,
       COALESCE(SUM(price_each), 0) AS price_each, COALESCE(SUM(revenue), 0) AS revenue,
       CAST(COALESCE(SUM(hour), 0) AS BIGINT) AS hour, CAST(COALESCE(SUM(minute), 0) AS BIGINT) AS minute
FROM clean WHERE month IS NOT NULL GROUP BY month ORDER BY month"""
)

BY_CITY_SQL = (
    _CLEAN_CTE
    + """SELECT city, CAST(COALESCE(SUM(quantity_ordered), 0) AS BIGINT) AS quantity_ordered,
       COALESCE(SUM(price_each), 0) AS price_each, CAST(COALESCE(SUM(month), 0) AS BIGINT) AS month,
       COALESCE(SUM(revenue), 0) AS revenue,
       CAST(COALESCE(SUM(hour), 0) AS BIGINT) AS hour, CAST(COALESCE(SUM(minute), 0) AS BIGINT) AS minute
FROM clean WHERE city IS NOT NULL GROUP BY city ORDER BY city"""
)

BY_HOUR_SQL = (
    _CLEAN_CTE
    + "SELECT hour, COUNT(order_id) AS line_count FROM clean WHERE hour IS NOT NULL GROUP BY hour ORDER BY hour"
)

_PRODUCT_CTE = (
    _CLEAN_CTE
    + """, product_summary AS (
  SELECT product, COUNT(*) AS line_count, CAST(COALESCE(SUM(quantity_ordered), 0) AS BIGINT) AS quantity_ordered,
         COALESCE(SUM(revenue), 0) AS revenue, AVG(price_each) AS mean_price
  FROM clean WHERE product IS NOT NULL GROUP BY product
)
"""
)

PRODUCT_SUMMARY_SQL = _PRODUCT_CTE + "SELECT * FROM product_summary ORDER BY product"
PRICE_LIST_SQL = _PRODUCT_CTE + "SELECT product, mean_price FROM product_summary ORDER BY product"
PRODUCTS_BY_QUANTITY_SQL = (
    _PRODUCT_CTE + "SELECT product, quantity_ordered, revenue FROM product_summary ORDER BY quantity_ordered DESC, product"
)
PRODUCTS_BY_REVENUE_SQL = (
    _PRODUCT_CTE + "SELECT product, quantity_ordered, revenue FROM product_summary ORDER BY revenue DESC, product"
)
PRICE_VS_QUANTITY_SQL = _PRODUCT_CTE + "SELECT product, quantity_ordered, mean_price FROM product_summary ORDER BY product"

_BASKET_CTE = (
    _CLEAN_CTE
    + """, baskets AS (
  SELECT order_id, list(product ORDER BY source_file, line_no) FILTER (WHERE product IS NOT NULL) AS items,
         COUNT(*) AS n_lines
  FROM clean WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) >= 2
), numbered AS (
  SELECT b.order_id, u.i, b.items[u.i] AS product
  FROM baskets b, (SELECT unnest(range(1, 1 + len(b2.items))) AS i, b2.order_id FROM baskets b2) u
  WHERE u.order_id = b.order_id
), pairs AS (
  SELECT x.product AS product_1, y.product AS product_2, COUNT(*) AS n
  FROM numbered x JOIN numbered y ON x.order_id = y.order_id AND x.i < y.i GROUP BY 1, 2
), triples AS (
  SELECT x.product AS product_1, y.product AS product_2, z.product AS product_3, COUNT(*) AS n
  FROM numbered x JOIN numbered y ON x.order_id = y.order_id AND x.i < y.i
       JOIN numbered z ON y.order_id = z.order_id AND y.i < z.i GROUP BY 1, 2, 3
)
"""
)

BASKETS_SQL = (
    _BASKET_CTE + "SELECT order_id, array_to_string(items, ',') AS products, n_lines FROM baskets"
)
PAIR_COUNTS_SQL = _BASKET_CTE + "SELECT product_1, product_2, n FROM pairs"
TOP_PAIRS_SQL = _BASKET_CTE + "SELECT * FROM pairs ORDER BY n DESC, product_1, product_2 LIMIT 10"
TOP_TRIPLES_SQL = _BASKET_CTE + "SELECT * FROM triples ORDER BY n DESC, product_1, product_2, product_3 LIMIT 10"

PAIR_LIFT_SQL = f"""
WITH held AS (SELECT DISTINCT order_id, product FROM ({CLEAN_SQL}) WHERE order_id IS NOT NULL AND product IS NOT NULL),
counts AS (SELECT product, COUNT(*) AS n FROM held GROUP BY product),
pairs AS (SELECT a.product AS product_1, b.product AS product_2, COUNT(*) AS n_orders FROM held a JOIN held b USING (order_id) WHERE a.product < b.product GROUP BY ALL)
SELECT product_1, product_2, n_orders, n_orders / c.n AS confidence_1, n_orders / d.n AS confidence_2,
       n_orders * (SELECT COUNT(DISTINCT order_id) FROM held) / (c.n::DOUBLE * d.n) AS lift
FROM pairs JOIN counts c ON c.product = product_1 JOIN counts d ON d.product = product_2
"""


def _best_sql(finding: str, rollup: str, value: str, names: str, answer: str) -> str:
    return f"(SELECT '{finding}' AS finding, {answer} AS answer, {value}::DOUBLE AS value FROM ({rollup}) ORDER BY {value} DESC, {names} LIMIT 1)"


REPORT_SQL = " UNION ALL ".join([
    _best_sql("month", BY_MONTH_SQL, "revenue", "month", "month::VARCHAR"),
    _best_sql("city", BY_CITY_SQL, "revenue", "city", "city"),
    _best_sql("hour", BY_HOUR_SQL, "line_count", "hour", "hour::VARCHAR"),
    _best_sql("best_seller", PRODUCTS_BY_QUANTITY_SQL, "quantity_ordered", "product", "product"),
    _best_sql("top_earner", PRODUCTS_BY_REVENUE_SQL, "revenue", "product", "product"),
    _best_sql("pair", TOP_PAIRS_SQL, "n", "product_1, product_2", "product_1 || ' + ' || product_2"),
    f"SELECT 'price_vs_quantity' AS finding, NULL AS answer, corr(mean_price, quantity_ordered) AS value FROM ({PRICE_VS_QUANTITY_SQL})",
])

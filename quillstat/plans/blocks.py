"""Single-operator reports over the project tables.

Each shows one building block on real data: a scan, a pattern or list filter, rows of
repeated groups, a per-row group concatenation, grouped non-missing counts, an ordered
preview, a union by column name and a text-to-number cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.functions import to_double
from quillstat.operators.aggregate import group_count, preview, union_all
from quillstat.operators.baskets import group_concat
from quillstat.operators.dedupe import repeated_groups
from quillstat.plans import epidemic, housing, sales


def run_table_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every row of the deaths panel as stored."""
    return epidemic.read_deaths(spark, base)


def run_filter_like(spark: SparkSession, base: str, pattern: str = "%States%") -> DataFrame:
    """Deaths rows whose location matches a LIKE pattern (case-sensitive)."""
    return epidemic.read_deaths(spark, base).where(F.col("location").like(pattern))


def run_filter_in_list(spark: SparkSession, base: str) -> DataFrame:
    """Roll-up rows of the listed continents."""
    deaths = epidemic.read_deaths(spark, base)
    return deaths.where(F.col("continent").isNull() & F.col("location").isin(*epidemic.CONTINENTS))


def run_rows_in_repeated_groups(spark: SparkSession, base: str) -> DataFrame:
    """Clean order lines whose order id occurs on two or more lines."""
    clean = sales.clean_lines(sales.read_lines(spark, base)).where(F.col("order_id").isNotNull())
    return repeated_groups(clean, ["order_id"])


def run_group_concat(spark: SparkSession, base: str) -> DataFrame:
    """Each clean line with an order id, with its order's products joined in file order."""
    clean = sales.clean_lines(sales.read_lines(spark, base)).where(F.col("order_id").isNotNull())
    lines = clean.select("order_id", "product", "source_file", "line_no")
    return group_concat(lines, ["order_id"], "product", sales.ORDER, "grouped")


def run_group_count(spark: SparkSession, base: str) -> DataFrame:
    """Non-missing values of every clean-line column per hour of day."""
    clean = sales.clean_lines(sales.read_lines(spark, base))
    return group_count(clean, ["hour"])


def run_preview_rows(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The first sales by id (a repeatable preview)."""
    return preview(housing.read_sales(spark, base), n, ["unique_id"])


def run_union_by_name(spark: SparkSession, base: str) -> DataFrame:
    """Both daily panels stacked by column name; columns of one panel are null in the other's rows."""
    return union_all([epidemic.read_deaths(spark, base), epidemic.read_vaccinations(spark, base)])


def run_cast_number(spark: SparkSession, base: str) -> DataFrame:
    """Unit prices of the raw export lines read as numbers; malformed text is null."""
    lines = sales.read_lines(spark, base)
    return lines.select("source_file", "line_no", "price_each", to_double("price_each").alias("price"))


TABLE_SCAN_SQL = "SELECT * FROM covid_deaths"
FILTER_LIKE_SQL = "SELECT * FROM covid_deaths WHERE location LIKE '%States%'"
FILTER_IN_LIST_SQL = """
SELECT * FROM covid_deaths
WHERE continent IS NULL AND location IN ('Europe', 'Asia', 'North America', 'South America', 'Africa', 'Oceania')
"""
ROWS_IN_REPEATED_GROUPS_SQL = (
    sales._CLEAN_CTE
    + """SELECT * FROM clean WHERE order_id IN (
  SELECT order_id FROM clean WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
)"""
)
GROUP_CONCAT_SQL = (
    sales._CLEAN_CTE
    + """, g AS (
  SELECT order_id, array_to_string(list(product ORDER BY source_file, line_no) FILTER (WHERE product IS NOT NULL), ',') AS grouped
  FROM clean WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT c.order_id, c.product, c.source_file, c.line_no, g.grouped
FROM clean c JOIN g ON c.order_id = g.order_id"""
)
GROUP_COUNT_SQL = (
    sales._CLEAN_CTE
    + """SELECT hour, COUNT(order_id) AS order_id, COUNT(product) AS product, COUNT(quantity_ordered) AS quantity_ordered,
       COUNT(price_each) AS price_each, COUNT(order_date) AS order_date, COUNT(purchase_address) AS purchase_address,
       COUNT(month) AS month, COUNT(revenue) AS revenue, COUNT(city) AS city, COUNT(minute) AS minute,
       COUNT(source_file) AS source_file, COUNT(line_no) AS line_no
FROM clean GROUP BY hour"""
)
PREVIEW_ROWS_SQL = "SELECT * FROM housing_sales ORDER BY unique_id LIMIT 100"
UNION_BY_NAME_SQL = """
SELECT continent, location, date, population, total_cases, new_cases, total_deaths, new_deaths,
       NULL::VARCHAR AS new_vaccinations, NULL::DOUBLE AS people_vaccinated, NULL::DOUBLE AS people_fully_vaccinated,
       NULL::DOUBLE AS total_boosters, NULL::DOUBLE AS median_age, NULL::DOUBLE AS aged_65_older, NULL::DOUBLE AS aged_70_older
FROM covid_deaths
UNION ALL
SELECT continent, location, date, NULL, NULL, NULL, NULL, NULL, new_vaccinations, people_vaccinated,
       people_fully_vaccinated, total_boosters, median_age, aged_65_older, aged_70_older
FROM covid_vaccinations
"""
CAST_NUMBER_SQL = """
SELECT source_file, line_no, price_each,
       CASE WHEN NOT isnan(TRY_CAST(trim(price_each, ' ') AS DOUBLE)) THEN TRY_CAST(trim(price_each, ' ') AS DOUBLE) END AS price
FROM order_lines
"""

"""Film revenue study over ``movies`` (one row per film record).

The study profiles missing values, cleans the records (whole-number money and votes, the
release text split into month, day and year parts, the unreliable year dropped, exact
repeats removed), ranks films by gross, fits gross to budget with a bootstrap band,
correlates the numeric columns, then encodes every text column as ordered integer codes
and reports the strongly correlated column pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstat.functions import split_words, whole_or_null
from quillstat.operators.aggregate import top_k
from quillstat.operators.profile import null_profile, table_profile
from quillstat.operators.regression import explained_by_groups, linear_model
from quillstat.operators.stats import (
    bootstrap_fit_band,
    category_codes,
    corr_matrix,
    corr_pairs,
    linear_fit,
    strong_pairs,
)
from quillstat.session import work_dir
from quillstat.sources import read_table, write_version
from quillstat.sources.csv_files import read_csv

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("released", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("votes", T.DoubleType()),
        T.StructField("director", T.StringType()),
        T.StructField("writer", T.StringType()),
        T.StructField("star", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("budget", T.DoubleType()),
        T.StructField("gross", T.DoubleType()),
        T.StructField("company", T.StringType()),
        T.StructField("runtime", T.DoubleType()),
    ]
)

WHOLE_COLUMNS = ["votes", "budget", "gross"]
NUMERIC_COLUMNS = ["score", "votes", "budget", "gross", "runtime"]
CLEAN_COLUMNS = [
    "name", "rating", "genre", "released", "score", "votes", "director", "writer", "star", "country",
    "budget", "gross", "company", "runtime", "released_year", "released_month", "released_day",
]
TEXT_COLUMNS = [
    "name", "rating", "genre", "released", "director", "writer", "star", "country", "company",
    "released_year", "released_month", "released_day",
]
MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december"]
MODEL_COLUMNS = ["score", "votes", "budget", "runtime"]
TOP_GROSSING = 25
STRONG_THRESHOLD = 0.5
BAND_GRID_POINTS = 100
BAND_RESAMPLES = 1000


def read_movies(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "movies", MOVIES_SCHEMA)


def clean(movies: DataFrame) -> DataFrame:
    """Whole-number votes, budget and gross; release text split into parts; year dropped; exact
    repeats over the remaining columns reduced to one row."""
    month, day, year, _rest = split_words("released", 4)
    typed = movies.select(
        *[
            (whole_or_null(c).alias(c) if c in WHOLE_COLUMNS else F.col(c))
            for c in movies.columns
            if c != "year"
        ],
        year.alias("released_year"),
        month.alias("released_month"),
        day.alias("released_day"),
    )
    return typed.select(*CLEAN_COLUMNS).dropDuplicates()


def release_dates(cleaned: DataFrame) -> DataFrame:
    """Release date, how exactly it is known, and release country of every film, from its release
    text: ``Month D, YYYY``, ``Month YYYY`` or ``YYYY`` before the first parenthesis, and the
    country from there to the last one. Other text and impossible dates give no date."""
    text = F.trim(F.substring_index("released", "(", 1))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(F.regexp_extract(text, "^([A-Za-z]+) ", 1)))
    year = F.substring(text, -4, 4).try_cast("int")
    day = F.regexp_extract(text, " ([0-9]{1,2}),", 1).try_cast("int")

    def date(*parts: Column) -> Column:
        return F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0), F.lit(0)).cast("date")

    forms = {
        "day": (r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}\z", date(year, month, day)),
        "month": (r"^[A-Za-z]+ [0-9]{4}\z", date(year, month, F.lit(1))),
        "year": (r"^[0-9]{4}\z", date(year, F.lit(1), F.lit(1))),
    }
    fits = [(text.rlike(pattern) & found.isNotNull(), name, found) for name, (pattern, found) in forms.items()]
    country = r"(?s)^[^(]*\((.*)\)[^)]*\z"
    return cleaned.select(
        "name",
        "released",
        F.coalesce(*[F.when(ok, found) for ok, _, found in fits]).alias("release_date"),
        F.coalesce(*[F.when(ok, F.lit(name)) for ok, name, _ in fits]).alias("date_precision"),
        F.when(F.col("released").rlike(country), F.regexp_extract("released", country, 1)).alias("release_country"),
    )


def profile(movies: DataFrame) -> DataFrame:
    """Row count, column count and types of the raw and the cleaned records."""
    return table_profile(movies, "raw").unionByName(table_profile(clean(movies), "clean"))


def top_grossing(cleaned: DataFrame, k: int = TOP_GROSSING) -> DataFrame:
    return top_k(cleaned, [F.desc_nulls_last("gross"), *[F.asc(c) for c in ("name", "released", "budget")]], k)


def top_by_column(cleaned: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS, k: int = TOP_GROSSING) -> DataFrame:
    """The ``k`` films with the highest value of each named numeric column.

    Places follow the value, then the name in binary order; missing values (NaN included) come
    last. All columns are ranked in one pass, and each task passes on at most ``k`` rows of each.
    """
    values = [F.struct(F.lit(c).alias("column_name"), F.nanvl(F.col(c).cast("double"), F.lit(None)).alias("value")) for c in columns]
    long = cleaned.select("name", F.explode(F.array(*values)).alias("v")).select("v.column_name", "name", "v.value")
    order = Window.partitionBy("column_name").orderBy(F.desc_nulls_last("value"), F.asc_nulls_last("name"))
    placed = long.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    return placed.select("column_name", "place", "name", "value")


def budget_gross_fit(cleaned: DataFrame) -> DataFrame:
    """Least-squares line of gross on budget, with r, over films with both values."""
    return linear_fit(cleaned, "budget", "gross")


def budget_vs_gross(cleaned: DataFrame) -> DataFrame:
    """Complete (budget, gross) points with the fitted value of the line."""
    fit = budget_gross_fit(cleaned)
    slope = fit.select("slope").scalar()
    intercept = fit.select("intercept").scalar()
    complete = cleaned.where(F.col("budget").isNotNull() & F.col("gross").isNotNull())
    budget = F.col("budget").cast("double")
    return complete.select(
        "name", budget.alias("budget"), F.col("gross").cast("double").alias("gross"),
        (intercept + slope * budget).alias("fitted_gross"),
    )


def regression_band(cleaned: DataFrame, seed: int = 0, n_boot: int = BAND_RESAMPLES) -> DataFrame:
    return bootstrap_fit_band(cleaned, "budget", "gross", BAND_GRID_POINTS, n_boot, seed)


def gross_model(cleaned: DataFrame) -> DataFrame:
    """Effect of score, votes, budget and runtime on gross, each with the others held fixed."""
    return linear_model(cleaned, MODEL_COLUMNS, "gross")


def gross_factors(cleaned: DataFrame) -> DataFrame:
    """How much of the variation in gross each text column explains, the strongest first."""
    shares = explained_by_groups(cleaned, TEXT_COLUMNS, "gross").withColumnRenamed("n_rows", "n_films")
    return shares.orderBy(F.desc_nulls_last("adjusted"), "column_name")


def numeric_correlations(cleaned: DataFrame) -> DataFrame:
    return corr_matrix(cleaned, NUMERIC_COLUMNS)


def codes(cleaned: DataFrame) -> DataFrame:
    """Every text column replaced by its rank among the column's sorted distinct values; null is -1."""
    return category_codes(cleaned, TEXT_COLUMNS)


def all_correlations(cleaned: DataFrame) -> DataFrame:
    return corr_matrix(codes(cleaned), CLEAN_COLUMNS)


def correlation_pairs(cleaned: DataFrame) -> DataFrame:
    return corr_pairs(all_correlations(cleaned))


def strong_correlations(cleaned: DataFrame, threshold: float = STRONG_THRESHOLD) -> DataFrame:
    return strong_pairs(correlation_pairs(cleaned), threshold)


def film_study(spark: SparkSession, source: str, output: str, source_format: str = "parquet") -> DataFrame:
    """The whole study: read the films (Parquet folder of tables, or a CSV file with a header)
    under a declared schema, write the null profile, cleaned table, top films, fit and both
    correlation matrices as versions under ``output``, and return the strong pairs."""
    if source_format == "csv":
        movies = read_csv(spark, source, MOVIES_SCHEMA)
    else:
        movies = read_movies(spark, source)
    out = output.rstrip("/")
    write_version(null_profile(movies), f"{out}/null_profile")
    cleaned_path = write_version(clean(movies), f"{out}/clean")
    cleaned = spark.read.parquet(cleaned_path)
    write_version(top_grossing(cleaned), f"{out}/top_grossing")
    write_version(budget_gross_fit(cleaned), f"{out}/budget_gross_fit")
    write_version(numeric_correlations(cleaned), f"{out}/numeric_correlations")
    codes_path = write_version(codes(cleaned), f"{out}/category_codes")
    coded = spark.read.parquet(codes_path)
    matrix_path = write_version(corr_matrix(coded, CLEAN_COLUMNS), f"{out}/all_correlations")
    return strong_pairs(corr_pairs(spark.read.parquet(matrix_path)), STRONG_THRESHOLD)


# ------------------------------------------------------------------ entry points (spark, folder)


def run_release_dates(spark: SparkSession, base: str) -> DataFrame:
    return release_dates(clean(read_movies(spark, base)))


def run_gross_model(spark: SparkSession, base: str) -> DataFrame:
    return gross_model(clean(read_movies(spark, base)))


def run_gross_factors(spark: SparkSession, base: str) -> DataFrame:
    return gross_factors(clean(read_movies(spark, base)))


def _clean(spark: SparkSession, base: str) -> DataFrame:
    return clean(read_movies(spark, base))


def run_null_profile(spark: SparkSession, base: str) -> DataFrame:
    return null_profile(read_movies(spark, base))


def run_table_profile(spark: SparkSession, base: str) -> DataFrame:
    return profile(read_movies(spark, base))


def run_clean(spark: SparkSession, base: str) -> DataFrame:
    return _clean(spark, base)


def run_top_grossing(spark: SparkSession, base: str) -> DataFrame:
    return top_grossing(_clean(spark, base))


def run_top_by_column(spark: SparkSession, base: str) -> DataFrame:
    return top_by_column(_clean(spark, base))


def run_budget_gross_fit(spark: SparkSession, base: str) -> DataFrame:
    return budget_gross_fit(_clean(spark, base))


def run_budget_vs_gross(spark: SparkSession, base: str) -> DataFrame:
    return budget_vs_gross(_clean(spark, base))


def run_regression_band(spark: SparkSession, base: str) -> DataFrame:
    return regression_band(_clean(spark, base))


def run_numeric_correlations(spark: SparkSession, base: str) -> DataFrame:
    return numeric_correlations(_clean(spark, base))


def run_category_codes(spark: SparkSession, base: str) -> DataFrame:
    return codes(_clean(spark, base))


def run_all_correlations(spark: SparkSession, base: str) -> DataFrame:
    return all_correlations(_clean(spark, base))


def run_correlation_pairs(spark: SparkSession, base: str) -> DataFrame:
    return correlation_pairs(_clean(spark, base))


def run_strong_correlations(spark: SparkSession, base: str) -> DataFrame:
    return strong_correlations(_clean(spark, base))


def run_film_study(spark: SparkSession, base: str) -> DataFrame:
    return film_study(spark, base, work_dir(spark, "film_study"))


# ------------------------------------------------------------------ reference SQL (DuckDB)


def _whole_sql(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) AND {c} = floor({c}) THEN TRY_CAST({c} AS BIGINT) END"


_CLEAN_CTE = f"""
WITH clean AS (
  SELECT DISTINCT name, rating, genre, released, score, {_whole_sql("votes")} AS votes, director, writer, star,
         country, {_whole_sql("budget")} AS budget, {_whole_sql("gross")} AS gross, company, runtime,
         string_split(released, ' ')[3] AS released_year, string_split(released, ' ')[1] AS released_month,
         string_split(released, ' ')[2] AS released_day
  FROM movies
)
"""

CLEAN_SQL = _CLEAN_CTE + "SELECT * FROM clean"

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, "
    + (
        f"COUNT(*) FILTER (WHERE {f.name} IS NULL OR isnan({f.name}))"
        if isinstance(f.dataType, T.DoubleType)
        else f"COUNT(*) FILTER (WHERE {f.name} IS NULL)"
    )
    + f" AS n_missing, n_missing / COUNT(*) AS fraction FROM movies"
    for f in MOVIES_SCHEMA.fields
)

TOP_GROSSING_SQL = _CLEAN_CTE + "SELECT * FROM clean ORDER BY gross DESC NULLS LAST, name, released, budget LIMIT 25"

TOP_BY_COLUMN_SQL = _CLEAN_CTE + " UNION ALL ".join(
    f"""SELECT * FROM (
  SELECT '{c}' AS column_name, CAST(ROW_NUMBER() OVER (ORDER BY value DESC NULLS LAST, name NULLS LAST) AS INTEGER) AS place, name, value
  FROM (SELECT name, CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END AS value FROM clean)
) WHERE place <= 25"""
    for c in NUMERIC_COLUMNS
)

BUDGET_GROSS_FIT_SQL = (
    _CLEAN_CTE
    + """SELECT regr_count(gross, budget) AS n,
       regr_sxy(gross, budget) / NULLIF(regr_sxx(gross, budget), 0) AS slope,
       regr_avgy(gross, budget) - regr_sxy(gross, budget) / NULLIF(regr_sxx(gross, budget), 0) * regr_avgx(gross, budget) AS intercept,
       regr_sxy(gross, budget) / NULLIF(sqrt(regr_sxx(gross, budget) * regr_syy(gross, budget)), 0) AS r
FROM clean"""
)

BUDGET_VS_GROSS_SQL = (
    _CLEAN_CTE
    + """, fit AS (
  SELECT regr_sxy(gross, budget) / NULLIF(regr_sxx(gross, budget), 0) AS slope,
         regr_avgy(gross, budget) - regr_sxy(gross, budget) / NULLIF(regr_sxx(gross, budget), 0) * regr_avgx(gross, budget) AS intercept
  FROM clean
)
SELECT name, CAST(budget AS DOUBLE) AS budget, CAST(gross AS DOUBLE) AS gross, intercept + slope * budget AS fitted_gross
FROM clean, fit WHERE budget IS NOT NULL AND gross IS NOT NULL"""
)


def _r_sql(a: str, b: str) -> str:
    return (
        f"regr_sxy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) / NULLIF(sqrt(regr_sxx(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE))"
        f" * regr_syy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE))), 0)"
    )


def _matrix_sql(table: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{a}' AS variable, " + ", ".join(f"{_r_sql(a, b)} AS {b}" for b in cols) + f" FROM {table}"
        for a in cols
    )


NUMERIC_CORRELATIONS_SQL = _CLEAN_CTE + _matrix_sql("clean", NUMERIC_COLUMNS)

_CODES_CTE = (
    _CLEAN_CTE
    + ", "
    + ", ".join(
        f"d_{c} AS (SELECT v, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS INTEGER) AS code "
        f"FROM (SELECT DISTINCT {c} AS v FROM clean WHERE {c} IS NOT NULL))"
        for c in TEXT_COLUMNS
    )
    + ", codes AS (SELECT "
    + ", ".join(
        (f"COALESCE(d_{c}.code, -1) AS {c}" if c in TEXT_COLUMNS else f"clean.{c} AS {c}") for c in CLEAN_COLUMNS
    )
    + " FROM clean "
    + " ".join(f"LEFT JOIN d_{c} ON clean.{c} = d_{c}.v" for c in TEXT_COLUMNS)
    + ")\n"
)

CATEGORY_CODES_SQL = _CODES_CTE + "SELECT * FROM codes"

ALL_CORRELATIONS_SQL = _CODES_CTE + _matrix_sql("codes", CLEAN_COLUMNS)

_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_r_sql(a, b)} AS corr FROM codes" for a in CLEAN_COLUMNS for b in CLEAN_COLUMNS
)

CORRELATION_PAIRS_SQL = _CODES_CTE + f"SELECT * FROM ({_PAIRS_SQL}) ORDER BY corr NULLS LAST"

STRONG_CORRELATIONS_SQL = _CODES_CTE + f"SELECT * FROM ({_PAIRS_SQL}) WHERE corr > 0.5 ORDER BY corr"

GROSS_FACTORS_SQL = f"""
WITH films AS ({CLEAN_SQL}),
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS v, CAST(gross AS DOUBLE) AS y FROM films" for c in TEXT_COLUMNS)}),
known AS (SELECT *, AVG(y) OVER (PARTITION BY column_name) AS m, AVG(y) OVER (PARTITION BY column_name, v) AS g FROM long WHERE v IS NOT NULL AND y IS NOT NULL),
sums AS (SELECT column_name, COUNT(*) AS n_films, COUNT(DISTINCT v) AS n_values, SUM((y - m) ** 2) AS t, SUM((y - g) ** 2) AS w FROM known GROUP BY column_name)
SELECT column_name, COALESCE(n_films, 0) AS n_films, COALESCE(n_values, 0) AS n_values, 1 - w / NULLIF(t, 0) AS explained,
       1 - (w / NULLIF(n_films - n_values, 0)) / (NULLIF(t, 0) / NULLIF(n_films - 1, 0)) AS adjusted
FROM (SELECT DISTINCT column_name FROM (VALUES {", ".join(f"('{c}')" for c in TEXT_COLUMNS)}) AS names(column_name)) LEFT JOIN sums USING (column_name)
"""

RELEASE_DATES_SQL = f"""
WITH films AS ({CLEAN_SQL}),
texts AS (SELECT name, released, trim(split_part(released, '(', 1), ' ') AS t, strpos(released, '(') AS a, length(released) - strpos(reverse(released), ')') + 1 AS b FROM films),
dates AS (
  SELECT *, CASE WHEN regexp_full_match(t, '[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}') THEN TRY_CAST(try_strptime(t, '%B %-d, %Y') AS DATE) END AS d,
         CASE WHEN regexp_full_match(t, '[A-Za-z]+ [0-9]{{4}}') THEN TRY_CAST(try_strptime(t, '%B %Y') AS DATE) END AS m,
         CASE WHEN regexp_full_match(t, '[0-9]{{4}}') THEN TRY_CAST(t || '-01-01' AS DATE) END AS y
  FROM texts)
SELECT name, released, COALESCE(d, m, y) AS release_date,
       CASE WHEN d IS NOT NULL THEN 'day' WHEN m IS NOT NULL THEN 'month' WHEN y IS NOT NULL THEN 'year' END AS date_precision,
       CASE WHEN a > 0 AND strpos(released, ')') > 0 AND b > a THEN substr(released, a + 1, b - a - 1) END AS release_country
FROM dates
"""

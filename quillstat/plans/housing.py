"""Property-records cleaning over ``housing_sales`` (one row per recorded sale).

The job converts the sale timestamp to a date, fills missing property addresses from other
sales of the same parcel, splits property and owner addresses into parts, unifies the
sold-as-vacant spellings, removes repeated sale records (keeping the lowest id) and drops
the source columns. Imputation runs first because both the split and the duplicate key
read the property address; the drop runs last because the key uses dropped columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstat.functions import ratio, recode, recode_with_default, split_at_first, split_from_right
from quillstat.operators.dedupe import keep_first, list_duplicates, number_duplicates
from quillstat.operators.impute import donor_candidates, groups_with_missing, impute_from_siblings
from quillstat.operators.medians import group_medians
from quillstat.operators.panel import earlier_known
from quillstat.plans._sql import ratio_sql
from quillstat.session import reliable_checkpoint, work_dir
from quillstat.sources import read_table, table_path, write_version
from quillstat.sources.tables import is_inside

SALES_SCHEMA = T.StructType(
    [
        T.StructField("unique_id", T.LongType()),
        T.StructField("parcel_id", T.StringType()),
        T.StructField("land_use", T.StringType()),
        T.StructField("property_address", T.StringType()),
        T.StructField("sale_date", T.TimestampNTZType()),
        T.StructField("sale_price", T.LongType()),
        T.StructField("legal_reference", T.StringType()),
        T.StructField("sold_as_vacant", T.StringType()),
        T.StructField("owner_name", T.StringType()),
        T.StructField("owner_address", T.StringType()),
        T.StructField("acreage", T.DoubleType()),
        T.StructField("tax_district", T.StringType()),
        T.StructField("land_value", T.LongType()),
        T.StructField("building_value", T.LongType()),
        T.StructField("total_value", T.LongType()),
        T.StructField("year_built", T.IntegerType()),
        T.StructField("bedrooms", T.IntegerType()),
        T.StructField("full_bath", T.IntegerType()),
        T.StructField("half_bath", T.IntegerType()),
    ]
)

# A sale recorded twice shares these five fields.
DUPLICATE_KEY = ["parcel_id", "property_address", "sale_price", "sale_date", "legal_reference"]

# Vacancy flag spellings: the short forms become the long ones.
VACANCY_SHORT_FORMS = {"Y": "Yes", "N": "No"}
# Preview mapping in which every other value (null included) becomes "No".
VACANCY_YES_FORMS = {"Yes": "Yes", "Y": "Yes"}

SOURCE_COLUMNS = ["sale_date", "property_address", "owner_address"]

# Sale ids per numbering block: a group of repeated records is numbered block by block.
ID_BLOCK = 1 << 16


def read_sales(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "housing_sales", SALES_SCHEMA)


# ------------------------------------------------------------------ steps


def missing_addresses(sales: DataFrame) -> DataFrame:
    """Sales whose property address is null (empty text does not count)."""
    return sales.where(F.col("property_address").isNull())


def parcels_with_missing(sales: DataFrame) -> DataFrame:
    """Every sale of a parcel that has at least one sale with a null address."""
    return groups_with_missing(sales, "parcel_id", "property_address")


def address_donors(sales: DataFrame) -> DataFrame:
    """Every (sale with a null address, other sale of the same parcel) pair with the address it would get."""
    return donor_candidates(sales, "parcel_id", "unique_id", "property_address").select(
        "unique_id",
        "parcel_id",
        "property_address",
        "donor_unique_id",
        F.col("donor_property_address").alias("donor_address"),
        F.col("property_address_fixed").alias("address_fixed"),
    )


def fill_addresses(sales: DataFrame) -> DataFrame:
    """Fill null addresses from the lowest-id other sale of the parcel that has one."""
    return impute_from_siblings(sales, "parcel_id", "unique_id", "property_address")


def property_split(sales: DataFrame) -> DataFrame:
    """Street and city of each stored property address, around its first comma."""
    street, city = split_at_first("property_address")
    return sales.select("unique_id", "property_address", street.alias("address"), city.alias("city"))


def owner_split(sales: DataFrame) -> DataFrame:
    """Street, city and state of each owner address, counted from the right."""
    state, city, street = split_from_right("owner_address", 3)
    return sales.where(F.col("owner_address").isNotNull()).select(
        "unique_id",
        "owner_address",
        street.alias("address_owner"),
        city.alias("city_owner"),
        state.alias("state_owner"),
    )


def vacancy_values(sales: DataFrame) -> DataFrame:
    """The distinct spellings of the sold-as-vacant flag (null is one value)."""
    return sales.select("sold_as_vacant").distinct()


def vacancy_preview(sales: DataFrame) -> DataFrame:
    """The vacancy flag beside its Yes/No form, every other value becoming No."""
    return sales.select(
        "unique_id",
        "sold_as_vacant",
        recode_with_default("sold_as_vacant", VACANCY_YES_FORMS, "No").alias("sold_as_vacant_fix"),
    )


def duplicate_numbers(sales: DataFrame) -> DataFrame:
    """Each sale numbered within its group of repeated records, by id."""
    return (
        number_duplicates(sales.select("unique_id", *DUPLICATE_KEY), DUPLICATE_KEY, ["unique_id"], block_size=ID_BLOCK)
        .select("unique_id", "parcel_id", "property_address", "sale_price", "sale_date", "legal_reference", "row_number")
        .orderBy("parcel_id", "unique_id")
    )


def duplicates(sales: DataFrame) -> DataFrame:
    """The repeated records a deduplication deletes (all but the lowest id of each group)."""
    return list_duplicates(sales, DUPLICATE_KEY, ["unique_id"], block_size=ID_BLOCK)


def prepared(sales: DataFrame) -> DataFrame:
    """Every cleaning step before the source columns are dropped."""
    filled = fill_addresses(sales)
    street, city = split_at_first("property_address")
    o_state, o_city, o_street = split_from_right("owner_address", 3)
    derived = filled.withColumns(
        {
            "sale_date_converted": F.col("sale_date").cast("date"),
            "address": street,
            "city": city,
            "address_owner": o_street,
            "city_owner": o_city,
            "state_owner": o_state,
            "sold_as_vacant": recode("sold_as_vacant", VACANCY_SHORT_FORMS),
        }
    )
    return keep_first(derived, DUPLICATE_KEY, ["unique_id"])


def clean(sales: DataFrame) -> DataFrame:
    """The cleaned property table: one row per surviving sale, source columns dropped."""
    return prepared(sales).drop(*SOURCE_COLUMNS)


def price_trend(cleaned: DataFrame) -> DataFrame:
    """Sales and median price per city and year, from the cleaned table. Rows without a price count
    as sales; a missing city is a group of its own."""
    years = cleaned.withColumn("sale_year", F.year("sale_date_converted"))
    medians = group_medians(years, ["city", "sale_year"], "sale_price")
    return medians.select("city", "sale_year", F.col("n_rows").alias("n_sales"), F.col("median").alias("median_price"))


def repeat_sales(cleaned: DataFrame) -> DataFrame:
    """Price change between successive priced sales of a parcel, by date and then id, from the
    cleaned table: one row per sale that has a predecessor."""
    priced = cleaned.where(F.col("sale_price").isNotNull()).select("unique_id", "parcel_id", "sale_price", F.col("sale_date_converted").alias("day"))
    # Read twice below; the cleaning behind it runs once.
    priced = reliable_checkpoint(priced)
    sale = F.struct("unique_id", "day", "sale_price")
    linked = earlier_known(priced, sale, ["parcel_id"], ["day", "unique_id"], "previous", F.trunc("day", "month"))
    return linked.where(F.col("previous").isNotNull()).select(
        "unique_id",
        "parcel_id",
        F.col("previous.unique_id").alias("previous_id"),
        F.date_diff("day", "previous.day").alias("days_between"),
        (ratio("sale_price", "previous.sale_price") - 1).alias("price_change"),
    )


def audit(sales: DataFrame) -> DataFrame:
    """The cleaning job's checks as counts on the prepared table, in one aggregate pass:
    addresses still missing, vacancy spellings left (null counts as one) and duplicates left
    (rows beyond the first of each key group, i.e. rows minus distinct keys; both should be 0
    but the spellings)."""
    state = prepared(sales)
    return state.agg(
        F.count_if(F.col("property_address").isNull()).cast("bigint").alias("addresses_missing"),
        (F.count_distinct("sold_as_vacant") + F.coalesce(F.max(F.col("sold_as_vacant").isNull().cast("int")), F.lit(0)))
        .cast("bigint")
        .alias("vacancy_values"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*DUPLICATE_KEY))).cast("bigint").alias("duplicates_left"),
    )


# ------------------------------------------------------------------ jobs


def merge_addresses(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Fill missing addresses in the stored sales table and write the result as a new version."""
    written = write_version(fill_addresses(read_sales(spark, source)), output)
    return spark.read.schema(SALES_SCHEMA).parquet(written)


def housing_clean(spark: SparkSession, source: str, output: str) -> DataFrame:
    """The whole cleaning job: read ``housing_sales`` under ``source`` and write the cleaned
    table as a new version under ``output`` (never over its own input). Returns the result."""
    if is_inside(output, table_path(source, "housing_sales")):
        raise ValueError("the cleaned table must not be written inside its input")
    return spark.read.parquet(write_version(clean(read_sales(spark, source)), output))


# ------------------------------------------------------------------ entry points (spark, folder)


def run_price_trend(spark: SparkSession, base: str) -> DataFrame:
    return price_trend(clean(read_sales(spark, base)))


def run_repeat_sales(spark: SparkSession, base: str) -> DataFrame:
    return repeat_sales(clean(read_sales(spark, base)))


def run_missing_addresses(spark: SparkSession, base: str) -> DataFrame:
    return missing_addresses(read_sales(spark, base))


def run_parcels_with_missing(spark: SparkSession, base: str) -> DataFrame:
    return parcels_with_missing(read_sales(spark, base))


def run_address_donors(spark: SparkSession, base: str) -> DataFrame:
    return address_donors(read_sales(spark, base))


def run_address_merge(spark: SparkSession, base: str) -> DataFrame:
    return merge_addresses(spark, base, work_dir(spark, "housing_address_merge"))


def run_property_split(spark: SparkSession, base: str) -> DataFrame:
    return property_split(read_sales(spark, base))


def run_owner_split(spark: SparkSession, base: str) -> DataFrame:
    return owner_split(read_sales(spark, base))


def run_vacancy_values(spark: SparkSession, base: str) -> DataFrame:
    return vacancy_values(read_sales(spark, base))


def run_vacancy_preview(spark: SparkSession, base: str) -> DataFrame:
    return vacancy_preview(read_sales(spark, base))


def run_duplicate_numbers(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_numbers(read_sales(spark, base))


def run_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return duplicates(read_sales(spark, base))


def run_clean(spark: SparkSession, base: str) -> DataFrame:
    return housing_clean(spark, base, work_dir(spark, "housing_clean"))


def run_audit(spark: SparkSession, base: str) -> DataFrame:
    return audit(read_sales(spark, base))


# ------------------------------------------------------------------ reference SQL (DuckDB)

_COLUMNS = ", ".join(f.name for f in SALES_SCHEMA.fields)
_KEY = ", ".join(DUPLICATE_KEY)

MISSING_ADDRESSES_SQL = "SELECT * FROM housing_sales WHERE property_address IS NULL"

PARCELS_WITH_MISSING_SQL = """
SELECT * FROM housing_sales
WHERE parcel_id IN (SELECT parcel_id FROM housing_sales WHERE property_address IS NULL)
"""

ADDRESS_DONORS_SQL = """
SELECT a.unique_id, a.parcel_id, a.property_address, b.unique_id AS donor_unique_id,
       b.property_address AS donor_address, COALESCE(a.property_address, b.property_address) AS address_fixed
FROM housing_sales a JOIN housing_sales b ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address IS NULL
"""

_FILLED_CTE = """
WITH donors AS (
  SELECT parcel_id, arg_min(property_address, unique_id) AS donor
  FROM housing_sales WHERE property_address IS NOT NULL AND parcel_id IS NOT NULL GROUP BY parcel_id
), filled AS (
  SELECT h.* REPLACE (COALESCE(h.property_address, d.donor) AS property_address)
  FROM housing_sales h LEFT JOIN donors d ON h.parcel_id = d.parcel_id
)
"""

ADDRESS_MERGE_SQL = _FILLED_CTE + f"SELECT {_COLUMNS} FROM filled"


def _first_comma_split_sql(col: str) -> tuple[str, str]:
    p = f"strpos({col}, ',')"
    keep = f"(length(rtrim({col}, ' ')) - {p} - 1)"
    street = f"CASE WHEN {p} > 0 THEN substr({col}, 1, {p} - 1) END"
    city = f"CASE WHEN {p} > 0 AND {keep} >= 0 THEN right({col}, {keep}) END"
    return street, city


def _from_right_sql(col: str, k: int) -> str:
    parts = f"string_split(replace({col}, ',', '.'), '.')"
    return f"CASE WHEN len({parts}) <= 4 THEN NULLIF({parts}[-{k}], '') END"


_STREET, _CITY = _first_comma_split_sql("property_address")

PROPERTY_SPLIT_SQL = f"SELECT unique_id, property_address, {_STREET} AS address, {_CITY} AS city FROM housing_sales"

OWNER_SPLIT_SQL = f"""
SELECT unique_id, owner_address, {_from_right_sql("owner_address", 3)} AS address_owner,
       {_from_right_sql("owner_address", 2)} AS city_owner, {_from_right_sql("owner_address", 1)} AS state_owner
FROM housing_sales WHERE owner_address IS NOT NULL
"""

VACANCY_VALUES_SQL = "SELECT DISTINCT sold_as_vacant FROM housing_sales"

VACANCY_PREVIEW_SQL = """
SELECT unique_id, sold_as_vacant,
       CASE WHEN sold_as_vacant IN ('Yes', 'Y') THEN 'Yes' ELSE 'No' END AS sold_as_vacant_fix
FROM housing_sales
"""

DUPLICATE_NUMBERS_SQL = f"""
SELECT unique_id, parcel_id, property_address, sale_price, sale_date, legal_reference,
       CAST(ROW_NUMBER() OVER (PARTITION BY {_KEY} ORDER BY unique_id) AS INTEGER) AS row_number
FROM housing_sales ORDER BY parcel_id
"""

DUPLICATES_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY {_KEY} ORDER BY unique_id) AS INTEGER) AS row_number
  FROM housing_sales
) WHERE row_number > 1
"""

_PREPARED_CTE = (
    _FILLED_CTE
    + f""", prepared AS (
  SELECT *,
         CAST(sale_date AS DATE) AS sale_date_converted,
         {_STREET} AS address, {_CITY} AS city,
         {_from_right_sql("owner_address", 3)} AS address_owner,
         {_from_right_sql("owner_address", 2)} AS city_owner,
         {_from_right_sql("owner_address", 1)} AS state_owner,
         CASE WHEN sold_as_vacant = 'Y' THEN 'Yes' WHEN sold_as_vacant = 'N' THEN 'No' ELSE sold_as_vacant END AS vacancy,
         ROW_NUMBER() OVER (PARTITION BY {_KEY} ORDER BY unique_id) AS rn
  FROM filled
), kept AS (SELECT * FROM prepared WHERE rn = 1)
"""
)

CLEAN_SQL = (
    _PREPARED_CTE
    + """SELECT unique_id, parcel_id, land_use, sale_price, legal_reference, vacancy AS sold_as_vacant, owner_name,
       acreage, tax_district, land_value, building_value, total_value, year_built, bedrooms, full_bath, half_bath,
       sale_date_converted, address, city, address_owner, city_owner, state_owner
FROM kept"""
)

AUDIT_SQL = (
    _PREPARED_CTE
    + f"""SELECT
  (SELECT COUNT(*) FROM kept WHERE property_address IS NULL) AS addresses_missing,
  (SELECT COUNT(DISTINCT vacancy) + MAX(CASE WHEN vacancy IS NULL THEN 1 ELSE 0 END) FROM kept) AS vacancy_values,
  (SELECT COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM kept GROUP BY {_KEY})) AS duplicates_left"""
)

DEDUPED_SQL = f"""
SELECT {_COLUMNS} FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY {_KEY} ORDER BY unique_id) AS rn FROM housing_sales
) WHERE rn = 1
"""

PRICE_TREND_SQL = f"""
SELECT city, year(sale_date_converted) AS sale_year, COUNT(*) AS n_sales, median(sale_price) AS median_price
FROM ({CLEAN_SQL}) GROUP BY ALL
"""

REPEAT_SALES_SQL = f"""
SELECT unique_id, parcel_id, previous_id, CAST(sale_date_converted - previous_date AS INT) AS days_between,
       {ratio_sql("sale_price", "previous_price")} - 1 AS price_change
FROM (
  SELECT *, LAG(unique_id) OVER w AS previous_id, LAG(sale_date_converted) OVER w AS previous_date, LAG(sale_price) OVER w AS previous_price
  FROM ({CLEAN_SQL}) WHERE sale_price IS NOT NULL
  WINDOW w AS (PARTITION BY parcel_id ORDER BY sale_date_converted, unique_id))
WHERE previous_id IS NOT NULL
"""

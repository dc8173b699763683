"""Epidemic reporting over two daily panels keyed by (location, date).

``covid_deaths`` holds cases and deaths, ``covid_vaccinations`` doses and coverage. Both
mix country rows with roll-up rows (World, continents, income levels) whose continent is
null, so every country-level measure filters on a known continent first. Death and dose
counts arrive as text and are typed once, as whole numbers, on the way in.

"Latest" means the greatest date anywhere in the deaths panel, taken before any filter;
locations that did not report that day are absent from snapshot rankings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstat.functions import ratio, whole_number
from quillstat.operators.filters import latest_snapshot
from quillstat.operators.panel import earlier_known, join_panels, rolling_total, running_total
from quillstat.plans._sql import exact_decimal_ratio_sql, ratio_sql, whole_number_sql
from quillstat.session import work_dir
from quillstat.sources import publish_view, read_table, stage_table, store_views, write_version

DEATHS_SCHEMA = T.StructType(
    [
        T.StructField("continent", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("population", T.DoubleType()),
        T.StructField("total_cases", T.DoubleType()),
        T.StructField("new_cases", T.DoubleType()),
        T.StructField("total_deaths", T.StringType()),
        T.StructField("new_deaths", T.StringType()),
    ]
)

VACCINATIONS_SCHEMA = T.StructType(
    [
        T.StructField("continent", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("new_vaccinations", T.StringType()),
        T.StructField("people_vaccinated", T.DoubleType()),
        T.StructField("people_fully_vaccinated", T.DoubleType()),
        T.StructField("total_boosters", T.DoubleType()),
        T.StructField("median_age", T.DoubleType()),
        T.StructField("aged_65_older", T.DoubleType()),
        T.StructField("aged_70_older", T.DoubleType()),
    ]
)

# Typed staging table for vaccination totals: counts as decimal(18,0), date as a timestamp.
STAGED_VACCINATIONS_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("population", T.DecimalType(18, 0)),
        T.StructField("new_vaccinations", T.DecimalType(18, 0)),
        T.StructField("total_vaccinations", T.DecimalType(18, 0)),
    ]
)

# Roll-up rows summed by the continent and income dashboards.
CONTINENTS = ["Europe", "Asia", "North America", "South America", "Africa", "Oceania"]
INCOME_LEVELS = ["High income", "Upper middle income", "Lower middle income", "Low income"]

AGE_MEASURES = ["median_age", "aged_65_older", "aged_70_older"]

DEFAULT_LOCATION = "United States"
DEFAULT_PATTERN = "States"

# Published view names.
VIEW_VACCINATED = "percent_population_vaccinated"
VIEW_AGE_MORTALITY = "age_mortality"
VIEW_MATCHING = "matching_locations_coverage"
VIEW_ALL_COUNTRIES = "all_countries_coverage"
STAGED_TABLE = "staged_vaccinations"


# ------------------------------------------------------------------ loading


def read_deaths(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "covid_deaths", DEATHS_SCHEMA)


def read_vaccinations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "covid_vaccinations", VACCINATIONS_SCHEMA)


def type_deaths(deaths: DataFrame) -> DataFrame:
    """Death counts from text to bigint (sign and digits after trimming blanks, else null)."""
    return deaths.withColumns(
        {"total_deaths": whole_number("total_deaths"), "new_deaths": whole_number("new_deaths")}
    )


def type_vaccinations(vaccinations: DataFrame) -> DataFrame:
    """Daily doses from text to bigint."""
    return vaccinations.withColumn("new_vaccinations", whole_number("new_vaccinations"))


def _countries(df: DataFrame) -> DataFrame:
    return df.where(F.col("continent").isNotNull())


def _with_population(df: DataFrame) -> DataFrame:
    return df.where(F.col("population").isNotNull())


def _month(date_col: str = "date"):
    return F.trunc(F.col(date_col), "month")


# ------------------------------------------------------------------ single-panel reports


def browse(deaths: DataFrame) -> DataFrame:
    """Every deaths row, unchanged, by location and date."""
    return deaths.orderBy("location", "date")


def global_totals(deaths: DataFrame) -> DataFrame:
    """One row: summed new cases and deaths over country rows, and deaths per case in percent."""
    return (
        _countries(deaths)
        .agg(F.sum("new_cases").alias("total_cases"), F.sum("new_deaths").alias("total_deaths"))
        .withColumn("death_rate_percentage", ratio("total_deaths", "total_cases", 100.0))
    )


def global_daily(deaths: DataFrame) -> DataFrame:
    """Per date over country rows: world new and cumulative cases and deaths, with percentages."""
    return (
        _countries(deaths)
        .groupBy("date")
        .agg(
            F.sum("new_cases").alias("world_new_cases"),
            F.sum("new_deaths").alias("world_new_deaths"),
            F.sum("total_cases").alias("world_total_cases"),
            F.sum("total_deaths").alias("world_total_deaths"),
        )
        .select(
            "date",
            "world_new_cases",
            "world_new_deaths",
            ratio("world_new_deaths", "world_new_cases", 100.0).alias("daily_death_percentage"),
            "world_total_cases",
            "world_total_deaths",
            ratio("world_total_deaths", "world_total_cases", 100.0).alias("total_death_percentage"),
        )
        .orderBy("date")
    )


def country_daily(deaths: DataFrame) -> DataFrame:
    """New and cumulative cases and deaths per country with a known population."""
    return (
        _with_population(_countries(deaths))
        .select("location", "date", "new_cases", "total_cases", "new_deaths", "total_deaths")
        .orderBy("location", "date")
    )


def fatality_ranking(deaths: DataFrame, min_cases: float = 100.0) -> DataFrame:
    """Deaths per case in percent on the latest date, countries with at least ``min_cases``."""
    snap = latest_snapshot(deaths, "date")
    return (
        _countries(snap)
        .where(F.col("total_cases") >= F.lit(min_cases))
        .select(
            "location",
            "total_cases",
            "total_deaths",
            ratio("total_deaths", "total_cases", 100.0).alias("death_rate_percentage"),
        )
        .orderBy(F.desc_nulls_last("death_rate_percentage"), "location")
    )


def _fatality_series(df: DataFrame) -> DataFrame:
    return df.select(
        "location",
        "date",
        "total_cases",
        "total_deaths",
        ratio("total_deaths", "total_cases", 100.0).alias("death_percentage"),
    )


def fatality_daily(deaths: DataFrame) -> DataFrame:
    """Daily deaths per case in percent for every country with a known population."""
    return _fatality_series(_with_population(_countries(deaths))).orderBy("location", "date")


def fatality_one_location(deaths: DataFrame, location: str = DEFAULT_LOCATION) -> DataFrame:
    """Daily deaths per case in percent for one location (exact name; continent not checked)."""
    rows = _with_population(deaths.where(F.col("location") == F.lit(location)))
    return _fatality_series(rows).orderBy("date")


def population_impact(deaths: DataFrame) -> DataFrame:
    """Share of population infected and dead on the latest date, per country with cases."""
    snap = latest_snapshot(deaths, "date")
    return (
        _countries(snap)
        .where(F.col("total_cases").isNotNull())
        .select(
            "location",
            "population",
            "total_cases",
            "total_deaths",
            ratio("total_cases", "population", 100.0).alias("population_infected_percentage"),
            ratio("total_deaths", "population", 100.0).alias("population_dead_from_covid_percentage"),
        )
        .orderBy("location")
    )


def infection_daily(deaths: DataFrame) -> DataFrame:
    """Share of population infected per country and date, highest first."""
    return (
        _with_population(_countries(deaths))
        .select(
            "location",
            "date",
            "population",
            "total_cases",
            ratio("total_cases", "population", 100.0).alias("percent_of_population_infected"),
        )
        .orderBy(F.desc_nulls_last("percent_of_population_infected"), "location", "date")
    )


def infection_ranking(deaths: DataFrame) -> DataFrame:
    """Share of population infected on the latest date, highest first."""
    snap = _with_population(_countries(latest_snapshot(deaths, "date")))
    return snap.select(
        "location",
        "total_cases",
        "population",
        ratio("total_cases", "population", 100.0).alias("population_infected_percentage"),
    ).orderBy(F.desc_nulls_last("population_infected_percentage"), "location")


def mortality_ranking(deaths: DataFrame) -> DataFrame:
    """Share of population dead on the latest date, highest first; population may be null."""
    snap = _countries(latest_snapshot(deaths, "date"))
    return snap.select(
        "location",
        "total_deaths",
        "population",
        ratio("total_deaths", "population", 100.0).alias("population_dead_from_covid_percentage"),
    ).orderBy(F.desc_nulls_last("population_dead_from_covid_percentage"), "location")


def death_count_ranking(deaths: DataFrame) -> DataFrame:
    """Recorded deaths on the latest date, compared as numbers, highest first."""
    snap = _with_population(_countries(latest_snapshot(deaths, "date")))
    return snap.select("location", F.col("total_deaths").alias("covid_deaths")).orderBy(
        F.desc_nulls_last("covid_deaths"), "location"
    )


def _rollup_totals(deaths: DataFrame, names: list[str], label: str, cases: str, dead: str) -> DataFrame:
    rows = deaths.where(F.col("continent").isNull() & F.col("location").isin(*names))
    return (
        rows.groupBy(F.col("location").alias(label))
        .agg(F.sum("new_cases").alias(cases), F.sum("new_deaths").alias(dead))
        .orderBy(F.desc_nulls_last(dead), label)
    )


def continent_totals(deaths: DataFrame, continents: list[str] = CONTINENTS) -> DataFrame:
    """Summed new cases and deaths of each continent roll-up row, most deaths first."""
    return _rollup_totals(deaths, continents, "location", "total_infections", "total_deaths")


def income_totals(deaths: DataFrame, levels: list[str] = INCOME_LEVELS) -> DataFrame:
    """Summed new cases and deaths of each income-level roll-up row, most deaths first."""
    return _rollup_totals(deaths, levels, "income_level", "infections", "deaths")


def country_peak_day(deaths: DataFrame) -> DataFrame:
    """Per country, the highest daily new case count and the earliest date it was reached.

    One grouped maximum over (new cases, earlier date first): partial aggregation before the
    shuffle, so even a location holding most rows is reduced map-side.
    """
    rows = _countries(deaths).where(F.col("new_cases").isNotNull())
    peak = F.max(F.struct(F.col("new_cases").alias("n"), (-F.unix_date("date")).alias("d")))
    return (
        rows.groupBy("location")
        .agg(peak.alias("_p"))
        .select(
            "location",
            F.date_from_unix_date(-F.col("_p.d")).alias("peak_date"),
            F.col("_p.n").alias("peak_new_cases"),
        )
        .orderBy("location")
    )


def rolling_week(deaths: DataFrame) -> DataFrame:
    """New cases and deaths of the last seven calendar days per country and date (typed input)."""
    rows = _countries(deaths).select("location", "date", "new_cases", "new_deaths")
    sums = rolling_total(rows, {"cases_7d": "new_cases", "deaths_7d": "new_deaths"}, ["location"], "date", 7)
    return sums.select("location", "date", "cases_7d", "deaths_7d")


def panel_audit(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Faults of the untyped daily panels per location, roll-ups included: days without a row between
    the first and the last, rows whose total cases fall below the last known ones, death counts that
    are no whole numbers, and rows without a vaccination row of that day, which joined views lose."""

    def unreadable(c: str) -> Column:
        return F.count_if(F.col(c).isNotNull() & whole_number(c).isNull())

    days = deaths.groupBy("location", "date").agg(
        F.count("*").alias("n"), F.max("total_cases").alias("cases"), (unreadable("new_deaths") + unreadable("total_deaths")).alias("unreadable"))
    days = earlier_known(days, "cases", ["location"], ["date"], "before", _month())
    reported = vaccinations.select("location", "date", F.lit(True).alias("matched")).distinct()
    return (
        join_panels(days, reported, ["location", "date"], "left")
        .groupBy("location")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("n").alias("n_days"),
            (F.date_diff(F.max("date"), F.min("date")) + 1 - F.count("*")).cast("bigint").alias("missing_days"),
            F.sum(F.when(F.col("cases") < F.col("before"), F.col("n")).otherwise(0)).alias("total_falls"),
            F.sum("unreadable").alias("unreadable_counts"),
            F.sum(F.when(F.col("matched"), 0).otherwise(F.col("n"))).alias("unmatched_days"),
        )
    )


def latest_known(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Latest known values per country, each column for itself, so that countries which stopped
    reporting keep their last report (typed deaths)."""

    def latest(c: str) -> Column:
        return F.max_by(c, F.when(F.col(c).isNotNull(), F.col("date"))).alias(c)

    def date_of(c: str, name: str) -> Column:
        return F.max(F.when(F.col(c).isNotNull(), F.col("date"))).alias(name)

    cases = _countries(deaths).groupBy("location").agg(
        latest("population"), latest("total_cases"), date_of("total_cases", "cases_date"), latest("total_deaths"))
    coverage = vaccinations.groupBy("location").agg(
        latest("people_vaccinated"), date_of("people_vaccinated", "vaccinated_date"), latest("people_fully_vaccinated"), latest("total_boosters"))
    return join_panels(cases, coverage, ["location"], "left").withColumn("percent_vaccinated", ratio("people_vaccinated", "population", 100.0))


def vaccination_lookup(vaccinations: DataFrame, location: str = DEFAULT_LOCATION) -> DataFrame:
    """All vaccination rows of one location, unchanged."""
    return vaccinations.where(F.col("location") == F.lit(location)).orderBy("date")


# ------------------------------------------------------------------ joined panels

_VACC_COLUMNS = [
    "new_vaccinations",
    "people_vaccinated",
    "people_fully_vaccinated",
    "total_boosters",
    "median_age",
    "aged_65_older",
    "aged_70_older",
]


def joined_panel(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Deaths rows with a known population beside the vaccination row of the same location and date."""
    left = _with_population(deaths)
    right = vaccinations.select("location", "date", *_VACC_COLUMNS)
    return join_panels(left, right, ["location", "date"]).select(
        "location",
        "date",
        "continent",
        "population",
        "total_cases",
        "new_cases",
        "total_deaths",
        "new_deaths",
        *_VACC_COLUMNS,
    )


def _country_join(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Country rows with a population, paired with their vaccination rows (typed inputs)."""
    return joined_panel(_countries(deaths), vaccinations)


def running_vaccinations(deaths: DataFrame, vaccinations: DataFrame, with_continent: bool = False) -> DataFrame:
    """Cumulative doses per country over time, from the joined panels (typed inputs).

    The running total is scanned month by month in parallel and offset by earlier months, so
    a location with a very long history never lands in one task.
    """
    joined = _country_join(deaths, vaccinations).select(
        "continent", "location", "date", "population", "new_vaccinations"
    )
    totals = running_total(joined, "new_vaccinations", ["location"], "date", "total_vaccinations", block=_month())
    cols = ["location", "date", "population", "new_vaccinations", "total_vaccinations"]
    return totals.select(*(["continent"] if with_continent else []), *cols)


def vaccinations_per_person(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Cumulative doses over population, a plain ratio that may exceed 1."""
    return running_vaccinations(deaths, vaccinations).withColumn(
        "vaccinations_per_person", ratio("total_vaccinations", "population")
    )


def stage_vaccinations(running: DataFrame, location: str | None = None) -> DataFrame:
    """Stage the running totals in the typed staging table (population rounded half up)."""
    prepared = running.select(
        "location",
        "date",
        F.round("population", 0).alias("population"),
        "new_vaccinations",
        "total_vaccinations",
    )
    return stage_table(prepared, STAGED_TABLE, STAGED_VACCINATIONS_SCHEMA, location)


def vaccination_ranking(staged: DataFrame) -> DataFrame:
    """Doses per person on the staged table's own last date, highest first, as decimal(37,19)."""
    snap = latest_snapshot(staged, "date")
    per_person = F.try_divide(F.col("total_vaccinations"), F.col("population"))
    return snap.select(
        "location",
        "population",
        "total_vaccinations",
        per_person.cast(T.DecimalType(37, 19)).alias("vaccinations_per_person"),
    ).orderBy(F.desc_nulls_last("vaccinations_per_person"), "location")


def age_mortality(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Share of population dead on the latest date beside age structure (view 2)."""
    snap = _with_population(_countries(latest_snapshot(deaths, "date")))
    ages = vaccinations.select("location", "date", "median_age", "aged_65_older", "aged_70_older")
    return (
        join_panels(snap, ages, ["location", "date"])
        .select(
            "location",
            "population",
            "total_deaths",
            ratio("total_deaths", "population", 100.0).alias("population_dead_from_covid_percentage"),
            "median_age",
            "aged_65_older",
            "aged_70_older",
        )
        .orderBy(F.desc_nulls_last("population_dead_from_covid_percentage"), "location")
    )


def age_impact(mortality: DataFrame) -> DataFrame:
    """How strongly each age measure of :func:`age_mortality` goes with the share of population
    dead: one row per measure with the Pearson correlation over the countries that have both."""
    share = F.col("population_dead_from_covid_percentage")

    def row(measure: str) -> Column:
        r = F.nanvl(F.corr(measure, share), F.lit(None))
        return F.struct(
            F.lit(measure).alias("measure"), F.count_if(F.col(measure).isNotNull() & share.isNotNull()).alias("n_locations"),
            F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"))

    return mortality.agg(F.array(*map(row, AGE_MEASURES)).alias("_rows")).select(F.inline("_rows"))


def _coverage(joined: DataFrame) -> DataFrame:
    return joined.select(
        "location",
        "date",
        "population",
        "total_cases",
        "total_deaths",
        ratio("total_deaths", "total_cases", 100.0).alias("death_percentage"),
        "new_vaccinations",
        "people_vaccinated",
        "people_fully_vaccinated",
        "total_boosters",
        ratio("people_vaccinated", "population", 100.0).alias("percent_vaccinated"),
        ratio("people_fully_vaccinated", "population", 100.0).alias("percent_fully_vaccinated"),
    )


def matching_locations_coverage(
    deaths: DataFrame, vaccinations: DataFrame, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Coverage over time for locations whose name contains ``pattern`` (view 3)."""
    rows = deaths.where(F.col("location").contains(F.lit(pattern)))
    return _coverage(joined_panel(rows, vaccinations))


def all_countries_coverage(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Coverage over time for every country (view 4)."""
    return _coverage(_country_join(deaths, vaccinations))


# ------------------------------------------------------------------ the whole job


def epidemic_report(spark: SparkSession, source: str, output: str, run_name: str = "report") -> DataFrame:
    """Read both panels with declared schemas, type counts once, stage the vaccination table,
    publish views 1 to 4 and write the four dashboard extracts under ``output/run_name``.

    Every output is written as a new version, so a rerun (or a restart after a stop) replaces
    what readers see with the same rows. Returns the all-countries view.
    """
    out = f"{output.rstrip('/')}/{run_name}"
    deaths = type_deaths(read_deaths(spark, source))
    vaccinations = type_vaccinations(read_vaccinations(spark, source))

    # View 1 is written once; the staged table is built from that written copy.
    running_path = write_version(running_vaccinations(deaths, vaccinations, with_continent=True), f"{out}/{VIEW_VACCINATED}")
    running = spark.read.parquet(running_path)
    staged = stage_vaccinations(running.drop("continent"), f"{out}/{STAGED_TABLE}")

    views = {
        VIEW_VACCINATED: running,
        VIEW_AGE_MORTALITY: age_mortality(deaths, vaccinations),
        VIEW_MATCHING: matching_locations_coverage(deaths, vaccinations),
        VIEW_ALL_COUNTRIES: all_countries_coverage(deaths, vaccinations),
    }
    extracts = {
        "vaccination_ranking": vaccination_ranking(staged),
        "global_totals": global_totals(deaths),
        "continent_totals": continent_totals(deaths),
        "population_impact": population_impact(deaths),
        "infection_daily": infection_daily(deaths),
    }
    for name, frame in {**views, **extracts}.items():
        written = frame if name == VIEW_VACCINATED else spark.read.parquet(write_version(frame, f"{out}/{name}"))
        if name in views:
            publish_view(written, name)
    return spark.table(VIEW_ALL_COUNTRIES)


#: The stored views by the analysis whose rows they hold.
STORED_VIEWS = {
    "epi_view_vaccinated": VIEW_VACCINATED,
    "epi_view_age_mortality": VIEW_AGE_MORTALITY,
    "epi_view_matching_locations": VIEW_MATCHING,
    "epi_view_all_countries": VIEW_ALL_COUNTRIES,
}


def store_analysis_views(spark: SparkSession, source: str, output: str) -> None:
    """Publish the four analysis views for later sessions, their rows stored under ``output``.
    Publishing again replaces them."""
    deaths, vaccinations = _typed(spark, source)
    store_views(
        {
            VIEW_VACCINATED: running_vaccinations(deaths, vaccinations, with_continent=True),
            VIEW_AGE_MORTALITY: age_mortality(deaths, vaccinations),
            VIEW_MATCHING: matching_locations_coverage(deaths, vaccinations),
            VIEW_ALL_COUNTRIES: all_countries_coverage(deaths, vaccinations),
        },
        output,
    )


def stored_view_listing(spark: SparkSession) -> DataFrame:
    """What a session finds under the names of the stored views: rows, columns and locations."""
    found = None
    for analysis, name in STORED_VIEWS.items():
        view = spark.table(name)
        row = view.agg(F.count("*").alias("n_rows"), F.lit(len(view.columns)).alias("n_columns"), F.count_distinct("location").alias("n_locations"))
        row = row.select(F.lit(analysis).alias("view_query"), F.lit(name).alias("view_name"), "*")
        found = row if found is None else found.unionByName(row)
    return found


# ------------------------------------------------------------------ entry points (spark, folder)


def _typed(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return type_deaths(read_deaths(spark, base)), type_vaccinations(read_vaccinations(spark, base))


def run_browse(spark: SparkSession, base: str) -> DataFrame:
    return browse(read_deaths(spark, base))


def run_global_totals(spark: SparkSession, base: str) -> DataFrame:
    return global_totals(type_deaths(read_deaths(spark, base)))


def run_global_daily(spark: SparkSession, base: str) -> DataFrame:
    return global_daily(type_deaths(read_deaths(spark, base)))


def run_country_daily(spark: SparkSession, base: str) -> DataFrame:
    return country_daily(type_deaths(read_deaths(spark, base)))


def run_fatality_ranking(spark: SparkSession, base: str) -> DataFrame:
    return fatality_ranking(type_deaths(read_deaths(spark, base)))


def run_fatality_daily(spark: SparkSession, base: str) -> DataFrame:
    return fatality_daily(type_deaths(read_deaths(spark, base)))


def run_fatality_one_location(spark: SparkSession, base: str) -> DataFrame:
    return fatality_one_location(type_deaths(read_deaths(spark, base)))


def run_population_impact(spark: SparkSession, base: str) -> DataFrame:
    return population_impact(type_deaths(read_deaths(spark, base)))


def run_infection_daily(spark: SparkSession, base: str) -> DataFrame:
    return infection_daily(type_deaths(read_deaths(spark, base)))


def run_infection_ranking(spark: SparkSession, base: str) -> DataFrame:
    return infection_ranking(type_deaths(read_deaths(spark, base)))


def run_mortality_ranking(spark: SparkSession, base: str) -> DataFrame:
    return mortality_ranking(type_deaths(read_deaths(spark, base)))


def run_death_count_ranking(spark: SparkSession, base: str) -> DataFrame:
    return death_count_ranking(type_deaths(read_deaths(spark, base)))


def run_continent_totals(spark: SparkSession, base: str) -> DataFrame:
    return continent_totals(type_deaths(read_deaths(spark, base)))


def run_income_totals(spark: SparkSession, base: str) -> DataFrame:
    return income_totals(type_deaths(read_deaths(spark, base)))


def run_country_peak_day(spark: SparkSession, base: str) -> DataFrame:
    return country_peak_day(read_deaths(spark, base))


def run_vaccination_lookup(spark: SparkSession, base: str) -> DataFrame:
    return vaccination_lookup(read_vaccinations(spark, base))


def run_joined_panel(spark: SparkSession, base: str) -> DataFrame:
    return joined_panel(read_deaths(spark, base), read_vaccinations(spark, base))


def run_running_vaccinations(spark: SparkSession, base: str) -> DataFrame:
    return running_vaccinations(*_typed(spark, base))


def run_vaccinations_per_person(spark: SparkSession, base: str) -> DataFrame:
    return vaccinations_per_person(*_typed(spark, base))


def run_vaccination_ranking(spark: SparkSession, base: str) -> DataFrame:
    running = running_vaccinations(*_typed(spark, base))
    staged = stage_vaccinations(running, work_dir(spark, STAGED_TABLE))
    return vaccination_ranking(staged)


def run_view_vaccinated(spark: SparkSession, base: str) -> DataFrame:
    return publish_view(running_vaccinations(*_typed(spark, base), with_continent=True), VIEW_VACCINATED)


def run_view_age_mortality(spark: SparkSession, base: str) -> DataFrame:
    return publish_view(age_mortality(*_typed(spark, base)), VIEW_AGE_MORTALITY)


def run_view_matching_locations(spark: SparkSession, base: str) -> DataFrame:
    return publish_view(matching_locations_coverage(*_typed(spark, base)), VIEW_MATCHING)


def run_view_all_countries(spark: SparkSession, base: str) -> DataFrame:
    return publish_view(all_countries_coverage(*_typed(spark, base)), VIEW_ALL_COUNTRIES)


def run_epidemic_report(spark: SparkSession, base: str) -> DataFrame:
    return epidemic_report(spark, base, work_dir(spark, "epidemic_report"))


def run_stored_views(spark: SparkSession, base: str) -> DataFrame:
    """Store the four views, then list them as a new session finds them."""
    store_analysis_views(spark, base, work_dir(spark, "stored_views"))
    return stored_view_listing(spark.newSession())


def run_rolling_week(spark: SparkSession, base: str) -> DataFrame:
    return rolling_week(type_deaths(read_deaths(spark, base)))


def run_age_impact(spark: SparkSession, base: str) -> DataFrame:
    return age_impact(age_mortality(*_typed(spark, base)))


def run_panel_audit(spark: SparkSession, base: str) -> DataFrame:
    return panel_audit(read_deaths(spark, base), read_vaccinations(spark, base))


def run_latest_known(spark: SparkSession, base: str) -> DataFrame:
    return latest_known(type_deaths(read_deaths(spark, base)), read_vaccinations(spark, base))


# ------------------------------------------------------------------ reference SQL (DuckDB)

_ND = whole_number_sql("new_deaths")
_TD = whole_number_sql("total_deaths")
_NV = whole_number_sql("new_vaccinations")

BROWSE_SQL = "SELECT * FROM covid_deaths ORDER BY location, date"

GLOBAL_TOTALS_SQL = f"""
SELECT SUM(new_cases) AS total_cases, CAST(SUM({_ND}) AS BIGINT) AS total_deaths,
       {ratio_sql(f"SUM({_ND})", "SUM(new_cases)", "100")} AS death_rate_percentage
FROM covid_deaths WHERE continent IS NOT NULL
"""

GLOBAL_DAILY_SQL = f"""
SELECT date, SUM(new_cases) AS world_new_cases, CAST(SUM({_ND}) AS BIGINT) AS world_new_deaths,
       {ratio_sql(f"SUM({_ND})", "SUM(new_cases)", "100")} AS daily_death_percentage,
       SUM(total_cases) AS world_total_cases, CAST(SUM({_TD}) AS BIGINT) AS world_total_deaths,
       {ratio_sql(f"SUM({_TD})", "SUM(total_cases)", "100")} AS total_death_percentage
FROM covid_deaths WHERE continent IS NOT NULL GROUP BY date ORDER BY date
"""

COUNTRY_DAILY_SQL = f"""
SELECT location, date, new_cases, total_cases, {_ND} AS new_deaths, {_TD} AS total_deaths
FROM covid_deaths WHERE continent IS NOT NULL AND population IS NOT NULL ORDER BY location, date
"""

FATALITY_RANKING_SQL = f"""
SELECT location, total_cases, {_TD} AS total_deaths,
       {ratio_sql(_TD, "total_cases", "100")} AS death_rate_percentage
FROM covid_deaths
WHERE date = (SELECT MAX(date) FROM covid_deaths) AND continent IS NOT NULL AND total_cases >= 100
ORDER BY death_rate_percentage DESC NULLS LAST
"""

FATALITY_DAILY_SQL = f"""
SELECT location, date, total_cases, {_TD} AS total_deaths,
       {ratio_sql(_TD, "total_cases", "100")} AS death_percentage
FROM covid_deaths WHERE continent IS NOT NULL AND population IS NOT NULL ORDER BY location, date
"""

FATALITY_ONE_LOCATION_SQL = f"""
SELECT location, date, total_cases, {_TD} AS total_deaths,
       {ratio_sql(_TD, "total_cases", "100")} AS death_percentage
FROM covid_deaths WHERE location = 'United States' AND population IS NOT NULL ORDER BY date
"""

POPULATION_IMPACT_SQL = f"""
SELECT location, population, total_cases, {_TD} AS total_deaths,
       {ratio_sql("total_cases", "population", "100")} AS population_infected_percentage,
       {ratio_sql(_TD, "population", "100")} AS population_dead_from_covid_percentage
FROM covid_deaths
WHERE date = (SELECT MAX(date) FROM covid_deaths) AND continent IS NOT NULL AND total_cases IS NOT NULL
ORDER BY location
"""

INFECTION_DAILY_SQL = f"""
SELECT location, date, population, total_cases,
       {ratio_sql("total_cases", "population", "100")} AS percent_of_population_infected
FROM covid_deaths WHERE continent IS NOT NULL AND population IS NOT NULL
ORDER BY percent_of_population_infected DESC NULLS LAST
"""

INFECTION_RANKING_SQL = f"""
SELECT location, total_cases, population,
       {ratio_sql("total_cases", "population", "100")} AS population_infected_percentage
FROM covid_deaths
WHERE date = (SELECT MAX(date) FROM covid_deaths) AND continent IS NOT NULL AND population IS NOT NULL
ORDER BY population_infected_percentage DESC NULLS LAST
"""

MORTALITY_RANKING_SQL = f"""
SELECT location, {_TD} AS total_deaths, population,
       {ratio_sql(_TD, "population", "100")} AS population_dead_from_covid_percentage
FROM covid_deaths WHERE date = (SELECT MAX(date) FROM covid_deaths) AND continent IS NOT NULL
ORDER BY population_dead_from_covid_percentage DESC NULLS LAST
"""

DEATH_COUNT_RANKING_SQL = f"""
SELECT location, {_TD} AS covid_deaths
FROM covid_deaths
WHERE date = (SELECT MAX(date) FROM covid_deaths) AND continent IS NOT NULL AND population IS NOT NULL
ORDER BY covid_deaths DESC NULLS LAST
"""

CONTINENT_TOTALS_SQL = f"""
SELECT location, SUM(new_cases) AS total_infections, CAST(SUM({_ND}) AS BIGINT) AS total_deaths
FROM covid_deaths
WHERE continent IS NULL AND location IN ('Europe', 'Asia', 'North America', 'South America', 'Africa', 'Oceania')
GROUP BY location ORDER BY total_deaths DESC NULLS LAST
"""

INCOME_TOTALS_SQL = f"""
SELECT location AS income_level, SUM(new_cases) AS infections, CAST(SUM({_ND}) AS BIGINT) AS deaths
FROM covid_deaths
WHERE continent IS NULL AND location IN ('High income', 'Upper middle income', 'Lower middle income', 'Low income')
GROUP BY location ORDER BY deaths DESC NULLS LAST
"""

VACCINATION_LOOKUP_SQL = "SELECT * FROM covid_vaccinations WHERE location = 'United States' ORDER BY date"

JOINED_PANEL_SQL = """
SELECT d.location, d.date, d.continent, d.population, d.total_cases, d.new_cases, d.total_deaths, d.new_deaths,
       v.new_vaccinations, v.people_vaccinated, v.people_fully_vaccinated, v.total_boosters,
       v.median_age, v.aged_65_older, v.aged_70_older
FROM covid_deaths d JOIN covid_vaccinations v ON d.location = v.location AND d.date = v.date
WHERE d.population IS NOT NULL ORDER BY d.location, d.date
"""

_RUNNING_CTE = f"""
WITH j AS (
  SELECT d.continent, d.location, d.date, d.population, {whole_number_sql("v.new_vaccinations")} AS new_vaccinations
  FROM covid_deaths d JOIN covid_vaccinations v ON d.location = v.location AND d.date = v.date
  WHERE d.continent IS NOT NULL AND d.population IS NOT NULL
), r AS (
  SELECT *, CAST(SUM(new_vaccinations) OVER (PARTITION BY location ORDER BY date) AS BIGINT) AS total_vaccinations
  FROM j
)
"""

RUNNING_VACCINATIONS_SQL = (
    _RUNNING_CTE + "SELECT location, date, population, new_vaccinations, total_vaccinations FROM r ORDER BY location, date"
)

VACCINATIONS_PER_PERSON_SQL = (
    _RUNNING_CTE
    + f"""SELECT location, date, population, new_vaccinations, total_vaccinations,
       {ratio_sql("total_vaccinations", "population")} AS vaccinations_per_person
FROM r ORDER BY location, date"""
)

VIEW_VACCINATED_SQL = (
    _RUNNING_CTE
    + "SELECT continent, location, date, population, new_vaccinations, total_vaccinations FROM r ORDER BY location, date"
)

VACCINATION_RANKING_SQL = (
    _RUNNING_CTE
    + """, s AS (
  SELECT location, CAST(date AS TIMESTAMP) AS date, CAST(ROUND(population) AS DECIMAL(18,0)) AS population,
         CAST(new_vaccinations AS DECIMAL(18,0)) AS new_vaccinations,
         CAST(total_vaccinations AS DECIMAL(18,0)) AS total_vaccinations
  FROM r
)
SELECT location, population, total_vaccinations,
       """
    + exact_decimal_ratio_sql("total_vaccinations", "population")
    + """ AS vaccinations_per_person
FROM s WHERE date = (SELECT MAX(date) FROM s)
ORDER BY vaccinations_per_person DESC NULLS LAST"""
)

VIEW_AGE_MORTALITY_SQL = f"""
SELECT d.location, d.population, {whole_number_sql("d.total_deaths")} AS total_deaths,
       {ratio_sql(whole_number_sql("d.total_deaths"), "d.population", "100")} AS population_dead_from_covid_percentage,
       v.median_age, v.aged_65_older, v.aged_70_older
FROM covid_deaths d JOIN covid_vaccinations v ON d.location = v.location AND d.date = v.date
WHERE d.date = (SELECT MAX(date) FROM covid_deaths) AND d.continent IS NOT NULL AND d.population IS NOT NULL
ORDER BY population_dead_from_covid_percentage DESC NULLS LAST
"""

_COVERAGE_SELECT = f"""
SELECT d.location, d.date, d.population, d.total_cases, {whole_number_sql("d.total_deaths")} AS total_deaths,
       {ratio_sql(whole_number_sql("d.total_deaths"), "d.total_cases", "100")} AS death_percentage,
       {whole_number_sql("v.new_vaccinations")} AS new_vaccinations,
       v.people_vaccinated, v.people_fully_vaccinated, v.total_boosters,
       {ratio_sql("v.people_vaccinated", "d.population", "100")} AS percent_vaccinated,
       {ratio_sql("v.people_fully_vaccinated", "d.population", "100")} AS percent_fully_vaccinated
FROM covid_deaths d JOIN covid_vaccinations v ON d.location = v.location AND d.date = v.date
"""

VIEW_MATCHING_LOCATIONS_SQL = (
    _COVERAGE_SELECT + "WHERE d.location LIKE '%States%' AND d.population IS NOT NULL ORDER BY d.location, d.date"
)

VIEW_ALL_COUNTRIES_SQL = (
    _COVERAGE_SELECT + "WHERE d.continent IS NOT NULL AND d.population IS NOT NULL ORDER BY d.location, d.date"
)

TYPED_DEATHS_SQL = f"""
SELECT continent, location, date, population, total_cases, new_cases, {_TD} AS total_deaths, {_ND} AS new_deaths
FROM covid_deaths
"""

COUNTRY_PEAK_DAY_SQL = """
WITH c AS (
  SELECT location, date, new_cases FROM covid_deaths WHERE continent IS NOT NULL AND new_cases IS NOT NULL
), m AS (SELECT location, MAX(new_cases) AS peak FROM c GROUP BY location)
SELECT c.location, MIN(c.date) AS peak_date, m.peak AS peak_new_cases
FROM c JOIN m ON c.location = m.location AND c.new_cases = m.peak
GROUP BY c.location, m.peak ORDER BY c.location
"""

STORED_VIEWS_SQL = " UNION ALL ".join(
    f"SELECT '{query}' AS view_query, '{name}' AS view_name, COUNT(*) AS n_rows, {n} AS n_columns, COUNT(DISTINCT location) AS n_locations FROM ({sql})"
    for (query, name), n, sql in zip(
        STORED_VIEWS.items(), (6, 7, 12, 12), (VIEW_VACCINATED_SQL, VIEW_AGE_MORTALITY_SQL, VIEW_MATCHING_LOCATIONS_SQL, VIEW_ALL_COUNTRIES_SQL))
)

ROLLING_WEEK_SQL = f"""
SELECT location, date, SUM(new_cases) OVER w AS cases_7d, CAST(SUM({_ND}) OVER w AS BIGINT) AS deaths_7d
FROM covid_deaths WHERE continent IS NOT NULL
WINDOW w AS (PARTITION BY location ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

PANEL_AUDIT_SQL = f"""
WITH days AS (SELECT DISTINCT location, date, total_cases FROM covid_deaths WHERE total_cases IS NOT NULL),
falls AS (
  SELECT d.location, d.date FROM covid_deaths d ASOF JOIN days e ON d.location = e.location AND d.date > e.date
  WHERE d.total_cases < e.total_cases),
rows AS (
  SELECT location, date, COUNT(*) AS n,
         SUM(CAST(new_deaths IS NOT NULL AND {_ND} IS NULL AS INT) + CAST(total_deaths IS NOT NULL AND {_TD} IS NULL AS INT)) AS bad
  FROM covid_deaths GROUP BY ALL)
SELECT location, MIN(date) AS first_date, MAX(date) AS last_date, CAST(SUM(n) AS BIGINT) AS n_days,
       CAST(MAX(date) - MIN(date) + 1 - COUNT(*) AS BIGINT) AS missing_days,
       (SELECT COUNT(*) FROM falls f WHERE f.location = rows.location) AS total_falls,
       CAST(SUM(bad) AS BIGINT) AS unreadable_counts,
       CAST(SUM(CASE WHEN (location, date) NOT IN (SELECT (location, date) FROM covid_vaccinations) THEN n ELSE 0 END) AS BIGINT) AS unmatched_days
FROM rows GROUP BY location
"""

_LATEST = "arg_max({0}, date) FILTER ({0} IS NOT NULL)"
LATEST_KNOWN_SQL = f"""
WITH d AS (
  SELECT location, {_LATEST.format("population")} AS population, {_LATEST.format("total_cases")} AS total_cases,
         MAX(date) FILTER (total_cases IS NOT NULL) AS cases_date, {_LATEST.format(_TD)} AS total_deaths
  FROM covid_deaths WHERE continent IS NOT NULL GROUP BY location),
v AS (
  SELECT location, {_LATEST.format("people_vaccinated")} AS people_vaccinated,
         MAX(date) FILTER (people_vaccinated IS NOT NULL) AS vaccinated_date,
         {_LATEST.format("people_fully_vaccinated")} AS people_fully_vaccinated, {_LATEST.format("total_boosters")} AS total_boosters
  FROM covid_vaccinations GROUP BY location)
SELECT d.*, v.* EXCLUDE (location), {ratio_sql("people_vaccinated", "population", "100")} AS percent_vaccinated
FROM d LEFT JOIN v USING (location)
"""

AGE_IMPACT_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS measure, COUNT(*) FILTER ({m} IS NOT NULL AND share IS NOT NULL) AS n_locations, "
    f"CASE WHEN COUNT(DISTINCT {m}) FILTER (share IS NOT NULL) > 1 AND COUNT(DISTINCT share) FILTER ({m} IS NOT NULL) > 1 THEN corr({m}, share) END AS correlation "
    f"FROM (SELECT *, population_dead_from_covid_percentage AS share FROM ({VIEW_AGE_MORTALITY_SQL}))"
    for m in AGE_MEASURES
)

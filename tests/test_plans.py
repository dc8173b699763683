"""Each analysis compared with its reference SQL (run by DuckDB over the same Parquet tables)."""

import pytest

from quillstat.plans import blocks, clinic, epidemic, film, housing, sales
from tests.compare import compare

CASES = [
    (epidemic.run_browse, epidemic.BROWSE_SQL),
    (epidemic.run_global_totals, epidemic.GLOBAL_TOTALS_SQL),
    (epidemic.run_global_daily, epidemic.GLOBAL_DAILY_SQL),
    (epidemic.run_country_daily, epidemic.COUNTRY_DAILY_SQL),
    (epidemic.run_fatality_ranking, epidemic.FATALITY_RANKING_SQL),
    (epidemic.run_fatality_daily, epidemic.FATALITY_DAILY_SQL),
    (epidemic.run_fatality_one_location, epidemic.FATALITY_ONE_LOCATION_SQL),
    (epidemic.run_population_impact, epidemic.POPULATION_IMPACT_SQL),
    (epidemic.run_infection_daily, epidemic.INFECTION_DAILY_SQL),
    (epidemic.run_infection_ranking, epidemic.INFECTION_RANKING_SQL),
    (epidemic.run_mortality_ranking, epidemic.MORTALITY_RANKING_SQL),
    (epidemic.run_death_count_ranking, epidemic.DEATH_COUNT_RANKING_SQL),
    (epidemic.run_continent_totals, epidemic.CONTINENT_TOTALS_SQL),
    (epidemic.run_income_totals, epidemic.INCOME_TOTALS_SQL),
    (epidemic.run_country_peak_day, epidemic.COUNTRY_PEAK_DAY_SQL),
    (epidemic.run_vaccination_lookup, epidemic.VACCINATION_LOOKUP_SQL),
    (epidemic.run_joined_panel, epidemic.JOINED_PANEL_SQL),
    (epidemic.run_running_vaccinations, epidemic.RUNNING_VACCINATIONS_SQL),
    (epidemic.run_vaccinations_per_person, epidemic.VACCINATIONS_PER_PERSON_SQL),
    (epidemic.run_vaccination_ranking, epidemic.VACCINATION_RANKING_SQL),
    (epidemic.run_view_vaccinated, epidemic.VIEW_VACCINATED_SQL),
    (epidemic.run_view_age_mortality, epidemic.VIEW_AGE_MORTALITY_SQL),
    (epidemic.run_view_matching_locations, epidemic.VIEW_MATCHING_LOCATIONS_SQL),
    (epidemic.run_view_all_countries, epidemic.VIEW_ALL_COUNTRIES_SQL),
    (epidemic.run_epidemic_report, epidemic.VIEW_ALL_COUNTRIES_SQL),
    (epidemic.run_stored_views, epidemic.STORED_VIEWS_SQL),
    (epidemic.run_rolling_week, epidemic.ROLLING_WEEK_SQL),
    (epidemic.run_panel_audit, epidemic.PANEL_AUDIT_SQL),
    (epidemic.run_latest_known, epidemic.LATEST_KNOWN_SQL),
    (housing.run_price_trend, housing.PRICE_TREND_SQL),
    (housing.run_repeat_sales, housing.REPEAT_SALES_SQL),
    (film.run_gross_factors, film.GROSS_FACTORS_SQL),
    (film.run_release_dates, film.RELEASE_DATES_SQL),
    (epidemic.run_age_impact, epidemic.AGE_IMPACT_SQL),
    (sales.run_pair_lift, sales.PAIR_LIFT_SQL),
    (sales.run_sales_report, sales.REPORT_SQL),
    (housing.run_missing_addresses, housing.MISSING_ADDRESSES_SQL),
    (housing.run_parcels_with_missing, housing.PARCELS_WITH_MISSING_SQL),
    (housing.run_address_donors, housing.ADDRESS_DONORS_SQL),
    (housing.run_address_merge, housing.ADDRESS_MERGE_SQL),
    (housing.run_property_split, housing.PROPERTY_SPLIT_SQL),
    (housing.run_owner_split, housing.OWNER_SPLIT_SQL),
    (housing.run_vacancy_values, housing.VACANCY_VALUES_SQL),
    (housing.run_vacancy_preview, housing.VACANCY_PREVIEW_SQL),
    (housing.run_duplicate_numbers, housing.DUPLICATE_NUMBERS_SQL),
    (housing.run_duplicates, housing.DUPLICATES_SQL),
    (housing.run_clean, housing.CLEAN_SQL),
    (housing.run_audit, housing.AUDIT_SQL),
    (sales.run_clean, sales.CLEAN_SQL),
    (sales.run_rows_with_missing, sales.ROWS_WITH_MISSING_SQL),
    (sales.run_by_month, sales.BY_MONTH_SQL),
    (sales.run_by_city, sales.BY_CITY_SQL),
    (sales.run_by_hour, sales.BY_HOUR_SQL),
    (sales.run_price_list, sales.PRICE_LIST_SQL),
    (sales.run_products_by_quantity, sales.PRODUCTS_BY_QUANTITY_SQL),
    (sales.run_products_by_revenue, sales.PRODUCTS_BY_REVENUE_SQL),
    (sales.run_price_vs_quantity, sales.PRICE_VS_QUANTITY_SQL),
    (sales.run_product_summary, sales.PRODUCT_SUMMARY_SQL),
    (sales.run_baskets, sales.BASKETS_SQL),
    (sales.run_pair_counts, sales.PAIR_COUNTS_SQL),
    (sales.run_top_pairs, sales.TOP_PAIRS_SQL),
    (sales.run_top_triples, sales.TOP_TRIPLES_SQL),
    (film.run_null_profile, film.NULL_PROFILE_SQL),
    (film.run_clean, film.CLEAN_SQL),
    (film.run_top_grossing, film.TOP_GROSSING_SQL),
    (film.run_budget_gross_fit, film.BUDGET_GROSS_FIT_SQL),
    (film.run_budget_vs_gross, film.BUDGET_VS_GROSS_SQL),
    (film.run_numeric_correlations, film.NUMERIC_CORRELATIONS_SQL),
    (film.run_category_codes, film.CATEGORY_CODES_SQL),
    (film.run_all_correlations, film.ALL_CORRELATIONS_SQL),
    (film.run_correlation_pairs, film.CORRELATION_PAIRS_SQL),
    (film.run_strong_correlations, film.STRONG_CORRELATIONS_SQL),
    (film.run_film_study, film.STRONG_CORRELATIONS_SQL),
    (clinic.run_yearly_proportions, clinic.YEARLY_PROPORTIONS_SQL),
    (clinic.run_monthly_proportions, clinic.MONTHLY_PROPORTIONS_SQL),
    (clinic.run_before_after, clinic.BEFORE_AFTER_SQL),
    (clinic.run_effect, clinic.EFFECT_SQL),
    (clinic.run_effect_by_clinic, clinic.EFFECT_BY_CLINIC_SQL),
    (blocks.run_table_scan, blocks.TABLE_SCAN_SQL),
    (blocks.run_filter_like, blocks.FILTER_LIKE_SQL),
    (blocks.run_filter_in_list, blocks.FILTER_IN_LIST_SQL),
    (blocks.run_rows_in_repeated_groups, blocks.ROWS_IN_REPEATED_GROUPS_SQL),
    (film.run_top_by_column, film.TOP_BY_COLUMN_SQL),
    (clinic.run_yearly_effect, clinic.YEARLY_EFFECT_SQL),
    (blocks.run_group_concat, blocks.GROUP_CONCAT_SQL),
    (blocks.run_group_count, blocks.GROUP_COUNT_SQL),
    (blocks.run_preview_rows, blocks.PREVIEW_ROWS_SQL),
    (blocks.run_union_by_name, blocks.UNION_BY_NAME_SQL),
    (blocks.run_cast_number, blocks.CAST_NUMBER_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[f"{r.__module__.split('.')[-1]}.{r.__name__}" for r, _ in CASES])
def test_matches_reference_sql(spark, sf01, run, sql):
    compare(run(spark, sf01), sql, sf01)


@pytest.mark.parametrize(
    "run, sql",
    [
        (housing.run_clean, housing.CLEAN_SQL),
        (sales.run_clean, sales.CLEAN_SQL),
        (film.run_clean, film.CLEAN_SQL),
        (epidemic.run_view_all_countries, epidemic.VIEW_ALL_COUNTRIES_SQL),
        (clinic.run_effect, clinic.EFFECT_SQL),
        (sales.run_pair_counts, sales.PAIR_COUNTS_SQL),
        (sales.run_pair_lift, sales.PAIR_LIFT_SQL),
        (film.run_release_dates, film.RELEASE_DATES_SQL),
        (epidemic.run_panel_audit, epidemic.PANEL_AUDIT_SQL),
        (epidemic.run_rolling_week, epidemic.ROLLING_WEEK_SQL),
        (housing.run_price_trend, housing.PRICE_TREND_SQL),
        (housing.run_repeat_sales, housing.REPEAT_SALES_SQL),
    ],
)
def test_odd_rows(spark, data_dir, run, sql):
    """The small copy with nulls, repeated rows and repeated keys."""
    compare(run(spark, f"{data_dir}/odd"), sql, f"{data_dir}/odd")


def test_housing_audit_passes(spark, sf01):
    row = housing.run_audit(spark, sf01).collect()[0]
    raw = {r[0] for r in housing.read_sales(spark, sf01).select("sold_as_vacant").distinct().collect()}
    spellings = {{"Y": "Yes", "N": "No"}.get(v, v) for v in raw}
    assert spellings <= {"Yes", "No", None}
    assert row.duplicates_left == 0 and row.vacancy_values == len(spellings)


def test_film_table_profile(spark, sf01):
    rows = film.run_table_profile(spark, sf01).collect()
    raw = [r for r in rows if r.stage == "raw"]
    clean = [r for r in rows if r.stage == "clean"]
    assert len(raw) == 15 and {r.n_columns for r in raw} == {15}
    assert len(clean) == 17 and {r.n_columns for r in clean} == {17}
    assert [r.column_name for r in clean] == film.CLEAN_COLUMNS
    types = {r.column_name: r.data_type for r in clean}
    assert types["budget"] == "bigint" and types["released_year"] == "string"
    assert clean[0].n_rows == film.run_clean(spark, sf01).count()


def test_address_merge_is_idempotent(spark, sf01):
    once = housing.fill_addresses(housing.read_sales(spark, sf01))
    twice = housing.fill_addresses(once)
    assert once.count() == housing.read_sales(spark, sf01).count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_merge_refuses_output_inside_input(spark, tmp_path):
    with pytest.raises(ValueError):
        sales.merge_export_files(spark, str(tmp_path), str(tmp_path / "merged"))


def test_film_study_reads_csv_under_declared_schema(spark, sf01, tmp_path):
    csv_dir = str(tmp_path / "movies_csv")
    film.read_movies(spark, sf01).write.option("header", "true").csv(csv_dir)
    from_csv = film.film_study(spark, csv_dir, str(tmp_path / "out_csv"), source_format="csv")
    compare(from_csv, film.STRONG_CORRELATIONS_SQL, sf01)


def test_clinic_study_reads_csv_with_dates(spark, sf01, tmp_path):
    source = tmp_path / "clinic_csv"
    clinic.read_yearly(spark, sf01).write.option("header", "true").csv(str(source / "clinic_yearly.csv"))
    clinic.read_monthly(spark, sf01).write.option("header", "true").option("dateFormat", "yyyy-MM-dd").csv(
        str(source / "clinic_monthly.csv")
    )
    row = clinic.clinic_study(spark, str(source), str(tmp_path / "out"), source_format="csv").collect()[0]
    effect = clinic.run_effect(spark, sf01).collect()[0]
    assert abs(row.mean_diff - effect.mean_diff) < 1e-12 and row.lower < row.upper
    written = spark.read.parquet(str(tmp_path / "out" / "before_after" / "version=*"))
    compare(written, clinic.BEFORE_AFTER_SQL, sf01)
    compare(spark.read.parquet(str(tmp_path / "out" / "effect" / "version=*")), clinic.EFFECT_SQL, sf01)


def test_epidemic_report_side_outputs(spark, sf01, tmp_path):
    epidemic.epidemic_report(spark, sf01, str(tmp_path), run_name="daily")
    out = tmp_path / "daily"
    from quillstat.sources import read_latest

    checks = {
        epidemic.VIEW_VACCINATED: epidemic.VIEW_VACCINATED_SQL,
        epidemic.VIEW_AGE_MORTALITY: epidemic.VIEW_AGE_MORTALITY_SQL,
        epidemic.VIEW_MATCHING: epidemic.VIEW_MATCHING_LOCATIONS_SQL,
        "vaccination_ranking": epidemic.VACCINATION_RANKING_SQL,
        "global_totals": epidemic.GLOBAL_TOTALS_SQL,
        "continent_totals": epidemic.CONTINENT_TOTALS_SQL,
        "population_impact": epidemic.POPULATION_IMPACT_SQL,
        "infection_daily": epidemic.INFECTION_DAILY_SQL,
    }
    for name, sql in checks.items():
        compare(read_latest(spark, str(out / name)), sql, sf01)
    epidemic.epidemic_report(spark, sf01, str(tmp_path), run_name="daily")
    compare(read_latest(spark, str(out / "global_totals")), epidemic.GLOBAL_TOTALS_SQL, sf01)


def test_mean_price_keeps_full_precision(spark):
    rows = [("x", "1", "1.00", "01/01/19 10:00", "1 A St, B, CA 1", "f", 2),
            ("x", "1", "1.00", "01/01/19 10:00", "1 A St, B, CA 1", "f", 3),
            ("x", "1", "2.00", "01/01/19 10:00", "1 A St, B, CA 1", "f", 4)]
    lines = spark.createDataFrame([("1", *r) for r in rows], sales.LINES_SCHEMA)
    got = sales.product_summary(sales.clean_lines(lines)).collect()[0].mean_price
    assert abs(got - 4.0 / 3.0) < 1e-15


def test_staged_table_has_declared_schema_and_is_replaced(spark, sf01):
    epidemic.run_vaccination_ranking(spark, sf01)
    first = spark.table(epidemic.STAGED_TABLE)
    n = first.count()
    epidemic.run_vaccination_ranking(spark, sf01)
    staged = spark.table(epidemic.STAGED_TABLE)
    assert staged.schema == epidemic.STAGED_VACCINATIONS_SCHEMA
    assert staged.count() == n == epidemic.run_running_vaccinations(spark, sf01).count()


def test_views_are_replaced_on_rerun(spark, sf01):
    for run, name in [
        (epidemic.run_view_vaccinated, epidemic.VIEW_VACCINATED),
        (epidemic.run_view_age_mortality, epidemic.VIEW_AGE_MORTALITY),
        (epidemic.run_view_matching_locations, epidemic.VIEW_MATCHING),
        (epidemic.run_view_all_countries, epidemic.VIEW_ALL_COUNTRIES),
    ]:
        n = run(spark, sf01).count()
        run(spark, sf01)
        assert spark.table(name).count() == n


def test_cleaning_jobs_refuse_to_write_inside_their_input(spark, sf01):
    with pytest.raises(ValueError):
        housing.housing_clean(spark, sf01, f"{sf01}/housing_sales.parquet/cleaned")
    with pytest.raises(ValueError):
        sales.sales_clean(spark, sf01, f"{sf01}/order_lines.parquet/clean")

"""Dashboard metrics over the five report tables.

Each function takes the report DataFrames it needs and returns a lazy
DataFrame.  Everything is declarative: filters and column lists reach the
Parquet scan, every metric is one pass of partial + final hash aggregation,
and the only data-dependent constant (the newest event of a table, which
anchors its 24-hour window) is a one-row aggregate over the two or three
event-time columns alone, broadcast to the scan that uses it.

Outputs are small by construction (one row, one row per period, or one row
per place), so nothing here ever brings raw rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.functions.common import (
    EVD_TEST_CODE,
    NOT_RECORDED,
    blank_to_null,
    date_text,
    event_time,
    first_present,
    has_text,
    in_last_24h,
    iso_week_saturday,
    sum0,
    utc_millis_text,
    utc_seconds_text,
)



def null_bigint() -> Column:
    return F.lit(None).cast("bigint")


def null_double() -> Column:
    return F.lit(None).cast("double")


def zero() -> Column:
    return F.lit(0).cast("bigint")


# --- event times per table (the best available instant of each report) ---

def case_event_time() -> Column:
    return event_time("investigation_datetime", "reporting_date")


def contact_event_time() -> Column:
    return event_time("registration_datetime", "registration_date")


def lab_event_time() -> Column:
    return event_time("result_datetime", "reporting_result_date", "collection_date")


def screening_event_time() -> Column:
    return event_time("screening_datetime", "reporting_date")


def outcome_event_time() -> Column:
    return event_time("outcome_recorded_datetime", "outcome_date", "reporting_date")


def evd_tests(lab: DataFrame) -> DataFrame:
    """Laboratory rows of the EVD assay (pushed down to the Parquet scan)."""
    return lab.where(F.col("test_code") == F.lit(EVD_TEST_CODE))


def with_anchor(df: DataFrame, event: Column, name: str = "_anchor") -> DataFrame:
    """``df`` with its newest event instant as column ``name``.

    The newest instant is a global aggregate over the event-time columns
    alone; it has exactly one row, so broadcasting it is bounded whatever the
    table size, and the join is a nested loop over a single build row."""
    bounds = df.agg(F.max(event).alias(name))
    return df.crossJoin(F.broadcast(bounds))


def patient_identifier() -> Column:
    return first_present("subject_identifier", "case_identifier")


def _round_half_away_1(total: Column, n: Column, divisor: int) -> Column:
    """round(total / n / divisor, 1), half away from zero, computed exactly in
    integers (no binary floating point before the final division by 10)."""
    n = F.when(n > 0, n)
    num = F.abs(total) * 20 + n * divisor
    den = n * (2 * divisor)
    tenths = (num - F.pmod(num, den)) / den
    return (F.signum(total) * tenths / 10.0).cast("double")


def lab_summary(lab: DataFrame) -> DataFrame:
    ev = lab_event_time()
    evd = with_anchor(evd_tests(lab), ev)
    anchor = F.col("_anchor")
    pos = F.col("positive_test_count").cast("bigint")
    neg = F.col("negative_test_count").cast("bigint")
    inc = F.col("inconclusive_test_count").cast("bigint")
    tat = F.col("turnaround_time_hours").cast("bigint")
    period = F.coalesce("reporting_result_date", "reporting_collection_date")
    agg = evd.agg(
        sum0("total_test_count").alias("tests_done"),
        sum0(pos).alias("positive"),
        sum0(neg).alias("negative"),
        sum0(inc).alias("inconclusive"),
        sum0("other_result_count").alias("other_results"),
        sum0("unknown_result_count").alias("unknown_results"),
        sum0("result_not_available_count").alias("pending_results"),
        F.sum(pos + neg + inc).alias("_den"),
        F.sum(tat).alias("_tat_sum"),
        F.count(tat).alias("_tat_n"),
        F.min(period).alias("_first"),
        F.max(period).alias("_last"),
        sum0(F.when(in_last_24h(ev, anchor), F.col("total_test_count"))).alias("tests_24h"),
    )
    # the exact distinct count runs as its own aggregation over the
    # identifier column alone, so only identifiers cross the shuffle (not
    # every partial sum alongside each identifier); the sums above need none
    patients = evd_tests(lab).agg(F.count_distinct(patient_identifier()).alias("patients_tested"))
    agg = agg.crossJoin(patients)
    positivity = F.when(
        F.col("_den") > 0, F.col("positive").cast("double") * 100.0 / F.col("_den")
    ).otherwise(F.lit(0.0))
    return agg.select(
        (F.col("tests_done") > 0).alias("available"),
        "tests_done", "positive", "negative", "inconclusive",
        "other_results", "unknown_results", "pending_results",
        positivity.alias("positivity_pct"),
        F.col("patients_tested").cast("bigint").alias("patients_tested"),
        _round_half_away_1(F.col("_tat_sum"), F.col("_tat_n"), 24).alias("avg_tat_days"),
        date_text("_first").alias("first_test"),
        date_text("_last").alias("last_test"),
        "tests_24h",
    )


def lab_patients_approx(lab: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct EVD patients: one small sketch per
    task, merged once, instead of shuffling every identifier."""
    est = F.approx_count_distinct(patient_identifier(), rsd=relative_sd)
    return evd_tests(lab).agg(est.cast("double").alias("patients_estimate"))


def lab_trend(lab: DataFrame) -> DataFrame:
    period_end = F.coalesce(
        "reporting_result_epi_week_end_date",
        "reporting_collection_epi_week_end_date",
        "reporting_result_date",
        "reporting_collection_date",
    )
    return (
        evd_tests(lab)
        .select(period_end.alias("period_end"), "total_test_count",
                "positive_test_count", "negative_test_count")
        .where(F.col("period_end").isNotNull())
        .groupBy("period_end")
        .agg(sum0("total_test_count").alias("tests"),
             sum0("positive_test_count").alias("positive"),
             sum0("negative_test_count").alias("negative"))
        .orderBy("period_end")
        .select(date_text("period_end").alias("date"), "tests", "positive", "negative")
    )


def case_summary(cases: DataFrame, outcomes: DataFrame, contacts: DataFrame) -> DataFrame:
    c_ev = case_event_time()
    c_anchor = F.col("_anchor")
    c = with_anchor(cases, c_ev).agg(
        sum0("total_investigation_count").alias("total_cases"),
        sum0("final_suspected_count").alias("suspected"),
        sum0("final_probable_count").alias("probable"),
        sum0("final_confirmed_count").alias("confirmed"),
        F.count_if(has_text("source_final_laboratory_result")).cast("bigint").alias("tested"),
        sum0("sample_collected_count").alias("samples_collected"),
        F.count_if(has_text("specimen_identifier")).cast("bigint").alias("with_specimen_id"),
        sum0(F.when(in_last_24h(c_ev, c_anchor), F.col("total_investigation_count"))).alias("cases_24h"),
        sum0(F.when(in_last_24h(c_ev, c_anchor), F.col("final_confirmed_count"))).alias("confirmed_24h"),
        utc_seconds_text(F.max(c_ev)).alias("window_end"),
    )
    o_ev = outcome_event_time()
    o_anchor = F.col("_anchor")
    o = with_anchor(outcomes, o_ev).agg(
        sum0("deceased_count").alias("deaths"),
        sum0("recovered_count").alias("recoveries"),
        sum0(F.when(in_last_24h(o_ev, o_anchor), F.col("deceased_count"))).alias("deaths_24h"),
        sum0(F.when(in_last_24h(o_ev, o_anchor), F.col("recovered_count"))).alias("recoveries_24h"),
    )
    k = contacts.agg(sum0("total_contact_registration_count").alias("contacts_listed"))
    # three one-row aggregates side by side: a 1 x 1 x 1 join
    return c.crossJoin(o).crossJoin(k).select(
        (F.col("total_cases") > 0).alias("available"),
        "total_cases", "suspected", "probable", "confirmed", "deaths", "recoveries",
        "tested", "samples_collected", "with_specimen_id",
        "cases_24h", "confirmed_24h", "deaths_24h", "recoveries_24h",
        "contacts_listed", "window_end",
        null_bigint().alias("admitted"),
        null_bigint().alias("admissions_24h"),
        null_bigint().alias("contacts_followed_up"),
        null_bigint().alias("imported_cases"),
        null_bigint().alias("local_cases"),
    )


def case_trend(cases: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Weekly curve: each table is pre-aggregated to weeks first, so only one
    row per week and table crosses the shuffle before the re-aggregation."""
    keys = ["reporting_epi_year", "reporting_epi_week"]
    has_week = F.col("reporting_epi_year").isNotNull() & F.col("reporting_epi_week").isNotNull()
    weekly_cases = (
        cases.where(has_week).groupBy(*keys)
        .agg(sum0("total_investigation_count").alias("total_cases"),
             sum0("final_suspected_count").alias("suspected"),
             sum0("final_confirmed_count").alias("confirmed"),
             F.max("reporting_epi_week_end_date").alias("week_end"),
             F.max("reporting_epi_week_label").alias("label"))
        .withColumn("deaths", zero())
    )
    weekly_deaths = (
        outcomes.where(has_week).groupBy(*keys)
        .agg(sum0("deceased_count").alias("deaths"),
             F.max("reporting_epi_week_label").alias("label"))
        .withColumn("week_end", iso_week_saturday(*keys))
        .withColumn("total_cases", zero())
        .withColumn("suspected", zero())
        .withColumn("confirmed", zero())
    )
    return (
        weekly_cases.unionByName(weekly_deaths)
        .groupBy(*keys)
        .agg(F.max("week_end").alias("week_end"),
             F.max("label").alias("label"),
             F.sum("total_cases").alias("total_cases"),
             F.sum("suspected").alias("suspected"),
             F.sum("confirmed").alias("confirmed"),
             F.sum("deaths").alias("deaths"))
        .orderBy(*keys)
        .select(F.col("reporting_epi_year").alias("epi_year"),
                F.col("reporting_epi_week").alias("epi_week"),
                date_text("week_end").alias("date"),
                F.coalesce("label", date_text("week_end")).alias("label"),
                "total_cases", "suspected", "confirmed", "deaths")
    )


def _suspected_screenings() -> Column:
    # a row with either part null adds nothing; flagged is never added
    return F.col("suspected_screening_count").cast("bigint") + F.col("probable_screening_count").cast("bigint")


def poe_summary(screening: DataFrame) -> DataFrame:
    ev = screening_event_time()
    anchor = F.col("_anchor")
    agg = with_anchor(screening, ev).agg(
        sum0("total_screening_count").alias("total_screened"),
        sum0("flagged_screening_count").alias("alerts"),
        sum0(_suspected_screenings()).alias("suspected"),
        sum0(F.when(in_last_24h(ev, anchor), F.col("total_screening_count"))).alias("screened_24h"),
        sum0(F.when(in_last_24h(ev, anchor), F.col("flagged_screening_count"))).alias("alerts_24h"),
        F.min("reporting_date").alias("_first"),
        F.max("reporting_date").alias("_last"),
    )
    return agg.select(
        (F.col("total_screened") > 0).alias("available"),
        "total_screened",
        F.col("total_screened").alias("screening_records"),
        null_bigint().alias("unique_travelers"),
        "alerts", "suspected",
        zero().alias("confirmed"), zero().alias("tested"),
        "screened_24h", "alerts_24h",
        date_text("_first").alias("first_screening"),
        date_text("_last").alias("last_screening"),
    )


def point_of_entry_name() -> Column:
    return F.coalesce(first_present("reporting_point_of_entry", "point_of_entry"), F.lit(NOT_RECORDED))


def poe_point_totals(screening: DataFrame) -> DataFrame:
    """Totals for every point of entry.  A hot airport is no problem: the
    partial aggregate folds its rows inside each task before the shuffle."""
    name = F.col("name")
    return (
        screening.select(point_of_entry_name().alias("name"), "total_screening_count",
                         "flagged_screening_count", _suspected_screenings().alias("_susp"))
        .groupBy("name")
        .agg(sum0("total_screening_count").alias("screened"),
             sum0("flagged_screening_count").alias("alerts"),
             sum0("_susp").alias("suspected"))
        .select(
            "name", "screened",
            F.col("screened").alias("screening_records"),
            null_bigint().alias("unique_travelers"),
            "alerts", "suspected",
            zero().alias("confirmed"), zero().alias("tested"),
            (F.lower(name).contains("unknown") | F.lower(name).contains("not recorded")).alias("unknown"),
        )
    )


def poe_by_point(screening: DataFrame, top: int = 20) -> DataFrame:
    return poe_point_totals(screening).orderBy(
        F.desc("screened"), F.desc("alerts"), F.asc("name")).limit(top)


def county_name() -> Column:
    return F.coalesce(blank_to_null("reporting_county"), F.lit(NOT_RECORDED))


def county_totals(cases: DataFrame, outcomes: DataFrame) -> DataFrame:
    per_case_county = (
        cases.select(county_name().alias("county"), "total_investigation_count", "final_confirmed_count")
        .groupBy("county")
        .agg(sum0("total_investigation_count").alias("total_cases"),
             sum0("final_confirmed_count").alias("confirmed"))
        .withColumn("deaths", zero())
    )
    per_outcome_county = (
        outcomes.select(county_name().alias("county"), "deceased_count")
        .groupBy("county")
        .agg(sum0("deceased_count").alias("deaths"))
        .withColumn("total_cases", zero())
        .withColumn("confirmed", zero())
    )
    return (
        per_case_county.unionByName(per_outcome_county)
        .groupBy("county")
        .agg(F.sum("total_cases").alias("total_cases"),
             F.sum("confirmed").alias("confirmed"),
             F.sum("deaths").alias("deaths"))
        .select("county", "total_cases", "confirmed", "deaths",
                zero().alias("screening_records"), zero().alias("screened"),
                zero().alias("lab_tests"), null_double().alias("laboratory_positivity_rate"))
    )


def geography_by_county(cases: DataFrame, outcomes: DataFrame, top: int = 20) -> DataFrame:
    return county_totals(cases, outcomes).orderBy(F.desc("total_cases"), F.asc("county")).limit(top)


def last_updated(cases: DataFrame, contacts: DataFrame, lab: DataFrame,
                 screening: DataFrame, outcomes: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Newest event day over all five tables at UTC midnight, else ``as_of``."""
    parts = [
        cases.agg(F.max(case_event_time()).alias("m")),
        contacts.agg(F.max(contact_event_time()).alias("m")),
        evd_tests(lab).agg(F.max(lab_event_time()).alias("m")),
        screening.agg(F.max(screening_event_time()).alias("m")),
        outcomes.agg(F.max(outcome_event_time()).alias("m")),
    ]
    newest = parts[0]
    for p in parts[1:]:
        newest = newest.unionByName(p)
    fallback = as_of if as_of is not None else F.current_timestamp()
    return newest.agg(F.max("m").alias("m")).select(
        F.when(F.col("m").isNull(), utc_millis_text(fallback))
        .otherwise(F.concat(date_text("m"), F.lit("T00:00:00.000Z")))
        .alias("last_updated")
    )


def gold_coverage(cases: DataFrame, lab: DataFrame, screening: DataFrame) -> DataFrame:
    def cover(name: str, df: DataFrame, date_col: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count"),
                      F.min(date_col).alias("first_date"),
                      F.max(date_col).alias("last_date")
                      ).select(F.lit(name).alias("table_name"), "row_count", "first_date", "last_date")

    return (cover("report_case_investigation", cases, "reporting_date")
            .unionByName(cover("report_lab_result", evd_tests(lab), "reporting_result_date"))
            .unionByName(cover("report_screening", screening, "reporting_date")))

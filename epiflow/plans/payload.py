"""The dashboard document: all metrics nested in one row, and its long form.

``metrics_payload`` assembles the one-row nested document the dashboard
serves (objects holding arrays of objects).  ``metrics_long`` flattens every
scalar of the same metrics to one row per path, the form used to audit and
compare the document.  Both are built from the metric DataFrames: one-row
results are joined side by side and the small multi-row results (at most one
row per week or per place) are folded into sorted arrays, so nothing here
grows with the number of report rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.plans import metrics

# Where each area of the dashboard takes its figures from; "pending" areas
# have no report table yet.  These labels are shown to dashboard users.
PROVENANCE = [
    ("cases", "live", "Source: gold.report_case_investigation / gold.report_contact_registration / gold.report_treatment_outcome"),
    ("labs", "live", "Source: gold.report_lab_result (EVD test code 86518-8)"),
    ("poe", "live", "Source: gold.report_screening"),
    ("geography", "live", "Source: gold.report_case_investigation / gold.report_treatment_outcome"),
    ("readiness", "pending", "Awaiting gold readiness indicators"),
    ("clinical", "live", "Source: gold.report_treatment_outcome"),
    ("community", "pending", "Awaiting gold community signal indicators"),
]

COUNTRY = "Kenya"
DISEASE = "Ebola"
ADAPTER = "backend-postgres"
WAREHOUSE = "gold analytics warehouse"


def provenance(spark: SparkSession) -> DataFrame:
    schema = T.StructType([T.StructField("area", T.StringType(), False),
                           T.StructField("source", T.StringType(), False),
                           T.StructField("label", T.StringType(), False)])
    return spark.createDataFrame(PROVENANCE, schema)


class Metrics:
    """The metric DataFrames of one set of report tables."""

    def __init__(self, cases: DataFrame, contacts: DataFrame, lab: DataFrame,
                 screening: DataFrame, outcomes: DataFrame, as_of: Column | None = None):
        self.spark = cases.sparkSession
        self.last_updated = metrics.last_updated(cases, contacts, lab, screening, outcomes, as_of)
        self.lab_summary = metrics.lab_summary(lab)
        self.lab_trend = metrics.lab_trend(lab)
        self.case_summary = metrics.case_summary(cases, outcomes, contacts)
        self.case_trend = metrics.case_trend(cases, outcomes)
        self.poe_summary = metrics.poe_summary(screening)
        self.poe_by_point = metrics.poe_by_point(screening)
        self.geography_by_county = metrics.geography_by_county(cases, outcomes)
        self.provenance = provenance(self.spark)


def _long_rows(df: DataFrame, query: str, key: Column | None, key_cols: tuple[str, ...]) -> DataFrame:
    entries = []
    for field in df.schema.fields:
        if field.name in key_cols:
            continue
        c = F.col(field.name)
        is_double = isinstance(field.dataType, T.DoubleType)
        numeric = isinstance(field.dataType, (T.LongType, T.IntegerType, T.DoubleType))
        path = (F.lit(f"{query}.{field.name}") if key is None
                else F.concat(F.lit(f"{query}["), key, F.lit(f"].{field.name}")))
        entries.append(F.struct(
            path.alias("path"),
            (F.lit(None).cast("string") if is_double else c.cast("string")).alias("value"),
            (c.cast("double") if numeric else F.lit(None).cast("double")).alias("number"),
        ))
    return df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def metrics_long(m: Metrics) -> DataFrame:
    week_key = F.concat(F.col("epi_year").cast("string"), F.lit("-"), F.col("epi_week").cast("string"))
    parts = [
        _long_rows(m.last_updated, "last_updated", None, ()),
        _long_rows(m.lab_summary, "lab_summary", None, ()),
        _long_rows(m.case_summary, "case_summary", None, ()),
        _long_rows(m.poe_summary, "poe_summary", None, ()),
        _long_rows(m.lab_trend, "lab_trend", F.col("date"), ("date",)),
        _long_rows(m.case_trend, "case_trend", week_key, ("epi_year", "epi_week")),
        _long_rows(m.poe_by_point, "poe_by_point", F.col("name"), ("name",)),
        _long_rows(m.geography_by_county, "geography_by_county", F.col("county"), ("county",)),
        _long_rows(m.provenance, "provenance", F.col("area"), ("area",)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Fields of the dashboard document, and the metric column each one shows; None: no source yet.
LAB_FIELDS = {
    "available": "available", "testsDone": "tests_done", "positive": "positive", "negative": "negative",
    "inconclusive": "inconclusive", "otherResults": "other_results", "pendingResults": "pending_results",
    "unknownResults": "unknown_results", "positivityPct": "positivity_pct", "patientsTested": "patients_tested",
    "avgTatDays": "avg_tat_days", "firstTest": "first_test", "lastTest": "last_test", "newTested24h": "tests_24h"}
LAB_TREND_FIELDS = {"date": "date", "tests": "tests", "positive": "positive", "negative": "negative"}
CASE_FIELDS = {
    "available": "available", "totalCases": "total_cases", "suspected": "suspected", "confirmed": "confirmed",
    "probable": "probable", "deaths": "deaths", "recoveries": "recoveries", "admitted": "admitted",
    "newCases24h": "cases_24h", "newConfirmed24h": "confirmed_24h", "newAdmissions24h": "admissions_24h",
    "newRecoveries24h": "recoveries_24h", "newDeaths24h": "deaths_24h", "latestCases": "cases_24h",
    "latestCaseDate": "latest_case_date", "last24hWindowEnd": "window_end", "contactsListed": "contacts_listed",
    "contactsFollowedUp": "contacts_followed_up", "importedCases": "imported_cases", "localCases": "local_cases",
    "testedCases": "tested", "samplesCollected": "samples_collected", "withSpecimenId": "with_specimen_id"}
CASE_TREND_FIELDS = {"date": "date", "label": "label", "totalCases": "total_cases", "suspected": "suspected",
                     "confirmed": "confirmed", "deaths": "deaths"}
POE_FIELDS = {
    "available": "available", "totalScreened": "total_screened", "screeningRecords": "screening_records",
    "uniqueTravelers": "unique_travelers", "alerts": "alerts", "suspected": "suspected", "confirmed": "confirmed",
    "tested": "tested", "newScreened24h": "screened_24h", "newAlerts24h": "alerts_24h", "latestScreened": "screened_24h",
    "latestAlerts": "alerts_24h", "firstScreening": "first_screening", "lastScreening": "last_screening", "note": "note"}
POINT_FIELDS = {
    "name": "name", "screened": "screened", "screeningRecords": "screening_records", "uniqueTravelers": "unique_travelers",
    "alerts": "alerts", "suspected": "suspected", "confirmed": "confirmed", "tested": "tested", "unknown": "unknown"}
COUNTY_FIELDS = {
    "county": "county", "totalCases": "total_cases", "confirmed": "confirmed", "deaths": "deaths", "screened": "screened",
    "screeningRecords": "screening_records", "labTests": "lab_tests", "laboratoryPositivityRate": "laboratory_positivity_rate"}
TRAVELLER_NOTE = ("Screening records are available by point of entry; "
                  "cross-system traveller deduplication is not yet implemented.")


def _shown(fields: dict[str, str]) -> Column:
    return F.struct(*[F.col(column).alias(name) for name, column in fields.items()])


def _sorted_array(df: DataFrame, order: list[Column], fields: dict[str, str]) -> DataFrame:
    """Fold a small result (at most one row per week or per place) into one
    array of structs, in the given order.  The order is carried inside the
    array elements, because collect_list alone keeps no order."""
    keyed = df.select(F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)]).alias("k"), _shown(fields).alias("v"))
    return keyed.agg(F.sort_array(F.collect_list(F.struct("k", "v"))).alias("a")).select(
        F.transform("a", lambda e: e["v"]).alias("items"))


def metrics_payload(m: Metrics) -> DataFrame:
    """One row: ``document`` (nested struct) and ``json`` (its JSON text with
    explicit nulls kept, since "not available" differs from 0)."""
    prov = m.provenance.agg(F.map_from_entries(F.collect_list(F.struct(
        "area", F.struct("source", "label")))).alias("provenance"))
    lab_trend = _sorted_array(m.lab_trend, [F.col("date")], LAB_TREND_FIELDS)
    case_trend = _sorted_array(m.case_trend, [F.col("epi_year"), F.col("epi_week")], CASE_TREND_FIELDS)
    by_poe = _sorted_array(m.poe_by_point, [-F.col("screened"), -F.col("alerts"), F.col("name")],
                           POINT_FIELDS)
    by_county = _sorted_array(m.geography_by_county, [-F.col("total_cases"), F.col("county")],
                              COUNTY_FIELDS)
    one_row = (
        m.last_updated.crossJoin(prov)
        .crossJoin(m.lab_summary.select(_shown(LAB_FIELDS).alias("labs")))
        .crossJoin(lab_trend.withColumnRenamed("items", "lab_trend"))
        .crossJoin(m.case_summary.withColumn("latest_case_date", F.substring("window_end", 1, 10)).select(
            _shown(CASE_FIELDS).alias("cases")))
        .crossJoin(case_trend.withColumnRenamed("items", "case_trend"))
        .crossJoin(m.poe_summary.withColumn("note", F.lit(TRAVELLER_NOTE)).select(_shown(POE_FIELDS).alias("poe")))
        .crossJoin(by_poe.withColumnRenamed("items", "by_poe"))
        .crossJoin(by_county.withColumnRenamed("items", "by_county"))
    )
    document = F.struct(
        F.struct(F.lit(COUNTRY).alias("country"), F.lit(DISEASE).alias("disease"),
                 F.col("last_updated").alias("lastUpdated"), F.lit(ADAPTER).alias("adapter"),
                 F.col("provenance")).alias("meta"),
        F.col("labs").withField("trend", F.col("lab_trend")).alias("labs"),
        F.col("cases").withField("trend", F.col("case_trend")).alias("cases"),
        F.col("poe").withField("byPoe", F.col("by_poe")).alias("poe"),
        F.struct((F.size("by_county") > 0).alias("available"),
                 F.col("by_county").alias("byCounty")).alias("geography"),
        F.struct(F.lit(False).alias("available"),
                 F.array().cast("array<string>").alias("metrics")).alias("readiness"),
        F.lit(WAREHOUSE).alias("source"),
    )
    return one_row.select(document.alias("document")).select(
        "document", F.to_json("document", {"ignoreNullFields": "false"}).alias("json"))

"""Early warning and nowcasting from the report tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiflow.functions.common import sum0
from epiflow.plans.metrics import county_name, evd_tests, point_of_entry_name

BASELINE_DAYS = 7
BASELINE_GAP = 2  # days between baseline and the day judged, so that a rising outbreak doesn't hide itself
DEVIATIONS = 3


def _daily(reports: DataFrame, kind: str, place: Column, count: str) -> DataFrame:
    return (reports.where("reporting_date is not null").groupBy(place.alias("place"), F.col("reporting_date").alias("date"))
            .agg(sum0(count).alias("daily_count")).select(F.lit(kind).alias("kind"), "place", "date", "daily_count"))


def outbreak_signals(cases: DataFrame, screenings: DataFrame) -> DataFrame:
    """Days with cases in a county or alerts at a point of entry, each against the place's own
    recent past.  A signal lies more than three standard deviations above the baseline's mean.

    Days are summed before they meet, so a place has one row per day.  The comparison
    is made in whole numbers: rounding can't turn a tie into a signal."""
    daily = _daily(cases, "county", county_name(), "total_investigation_count").unionByName(
        _daily(screenings, "point_of_entry", point_of_entry_name(), "flagged_screening_count"))
    n, count = BASELINE_DAYS, F.col("daily_count")
    past = (Window.partitionBy("kind", "place").orderBy(F.unix_date("date"))
            .rangeBetween(-(BASELINE_GAP + BASELINE_DAYS), -(BASELINE_GAP + 1)))
    # days without reports count as 0 and so add nothing to either sum
    judged = daily.select("*", F.coalesce(F.sum(count).over(past), F.lit(0)).alias("_sum"),
                          F.coalesce(F.sum(count * count).over(past), F.lit(0)).alias("_squares")).where("daily_count > 0")
    spread = n * F.col("_squares") - F.col("_sum") * F.col("_sum")  # n (n - 1) times the variance
    above = n * count - F.col("_sum")                               # n times the distance from the mean
    return judged.select("kind", "place", "date", "daily_count", (F.col("_sum") / n).alias("baseline_mean"),
                         F.sqrt(spread / (n * (n - 1))).alias("baseline_sd"),
                         ((above > 0) & ((n - 1) * above * above > DEVIATIONS**2 * n * spread)).alias("signal"))


def lab_nowcast(lab: DataFrame) -> DataFrame:
    """EVD positives reported per collection day, and expected once all results are in.

    For every delay, past days tell by how much their positives grew on that day after
    collection.  A recent day is raised by the growth of all delays still ahead of it.
    After the first grouping there is one row per collection day and delay."""
    delay = F.date_diff("reporting_result_date", "reporting_collection_date")
    cells = (evd_tests(lab).where("reporting_collection_date is not null")
             .select(F.col("reporting_collection_date").alias("collection_date"), F.when(delay >= 0, delay).alias("delay"), "positive_test_count")
             .groupBy("collection_date", "delay").agg(sum0("positive_test_count").alias("positives")))
    bounds = cells.agg(F.max(F.date_add("collection_date", F.col("delay"))).alias("newest"), F.max("delay").alias("longest"))
    answered = cells.where("delay is not null").join(bounds)
    age = F.date_diff("newest", "collection_date")
    # results known before the k-th day after collection, over all days old enough to have seen that day
    last = F.least(age, F.col("longest"))
    before = (answered.where(F.col("delay") < last).select(F.explode(F.sequence(F.col("delay") + 1, last)).alias("k"), "positives")
              .groupBy("k").agg(F.sum("positives").alias("before")))
    during = answered.groupBy(F.col("delay").alias("k")).agg(F.sum("positives").alias("during"))
    delays = bounds.where("longest > 0").select(F.explode(F.sequence(F.lit(1), "longest")).alias("k"))
    growth = F.when(F.col("before") > 0, 1 + F.coalesce("during", F.lit(0)) / F.col("before")).otherwise(1.0)
    # one row per delay
    ahead = delays.join(before, "k", "left").join(during, "k", "left").select(
        "k", F.product(growth).over(Window.orderBy(F.desc("k"))).alias("factor"))
    days = cells.groupBy("collection_date").agg(F.sum(F.when(F.col("delay").isNotNull(), F.col("positives")).otherwise(0)).alias("reported"))
    return (days.join(bounds).withColumn("k", F.greatest(age + 1, F.lit(1))).join(ahead, "k", "left")
            .select("collection_date", "reported", (F.col("reported") * F.coalesce("factor", F.lit(1.0))).alias("expected")))

"""Monthly bed occupancy per hospital."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    last_day,
    lead,
    least,
    sequence,
)

from claimstar.functions.dates import month_number_to_date, month_number
from claimstar.sources.feeds import Feeds, current_claims, read_feeds


def compute_monthly_bed_occupancy(feeds: Feeds) -> DataFrame:
    """Compute bed nights, peak census and occupancy rate per hospital and month.

    Uses each claim's latest submission. A stay occupies a bed from the night of admission through
    the night before discharge. Occupancy is null for a hospital without a positive bed count.

    To avoid exploding stays into nights, admissions and discharges are netted per day. Their
    running sum is the census, which is constant until the next admission or discharge date.
    """
    stays = current_claims(feeds.claims, "provider_id", "admit_date", "discharge_date")
    provider_window = Window.partitionBy("provider_id").orderBy("day")
    census_intervals = (
        stays.filter("provider_id IS NOT NULL AND discharge_date > admit_date")
        .selectExpr(
            "provider_id",
            "stack(2, admit_date, 1, discharge_date, -1) AS (day, change)",
        )
        .groupBy("provider_id", "day")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "census": F.sum("change").over(provider_window),
                "last_night": date_sub(lead("day").over(provider_window), 1),
            }
        )
        .filter("census > 0")
    )
    last_night_in_month = least("last_night", last_day("stay_month"))
    nights = datediff(last_night_in_month, greatest("day", "stay_month")) + 1
    capacity = expr(
        "IF(bed_count > 0, DOUBLE(bed_count), NULL) * day(last_day(stay_month))"
    )
    return (
        census_intervals.withColumn(
            "month", explode(sequence(month_number("day"), month_number("last_night")))
        )
        .withColumn("stay_month", month_number_to_date(col("month")))
        .groupBy("provider_id", "stay_month")
        .agg(
            F.sum(col("census") * nights).alias("bed_nights"),
            F.max("census").alias("peak_census"),
        )
        .join(feeds.current("hospitals", "bed_count"), "provider_id", "left")
        .withColumn("occupancy", col("bed_nights") / capacity)
        .drop("bed_count")
    )


def run_monthly_bed_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hospital's monthly bed nights, peak census and occupancy rate."""
    return compute_monthly_bed_occupancy(read_feeds(spark, data_dir))

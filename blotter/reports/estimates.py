"""Aggregations based on bounded-size sketches, which avoid shuffling every incident."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import day_of, month_start, seconds_between
from blotter.reports.repeats import PLACE_KEY

# 2**14 registers give a standard error of about 0.8% in at most 16 KB.
HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
DELAY_QUANTILES = {"p50_sec": 0.5, "p90_sec": 0.9, "p99_sec": 0.99}
MIN_FREQUENT_SHARE = 0.002


def _hll_sketch(required_column: str, *columns: str) -> Column:
    """Build a sketch of hashed values, since HLL skips empty strings and rejects composite keys."""
    return F.hll_sketch_agg(
        F.when(F.col(required_column).isNotNull(), F.xxhash64(*columns)),
        HLL_LG_CONFIG_K,
    )


def daily_sketches(incidents: DataFrame) -> DataFrame:
    """Return incident counts and HyperLogLog sketches of cases and blocks per day and type."""
    return incidents.groupBy(day_of("date").alias("date"), "primary_type").agg(
        F.count("*").alias("incidents"),
        _hll_sketch("case_number", "case_number").alias("cases"),
        _hll_sketch("block", *PLACE_KEY).alias("blocks"),
    )


def estimate_distinct_by_month(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cases and blocks per month and type, per month, and overall.

    Filter ``sketches`` by date first to get estimates for any other period.
    """
    merge_exprs = [
        F.sum("incidents").alias("incidents"),
        *(F.hll_union_agg(name).alias(name) for name in ("cases", "blocks")),
    ]
    return (
        sketches.groupBy(month_start("date").alias("month"), "primary_type")
        .agg(*merge_exprs)
        .rollup("month", "primary_type")
        .agg(*merge_exprs)
        .withColumns(
            {name: F.hll_sketch_estimate(name) for name in ("cases", "blocks")}
        )
    )


def estimate_update_delay_quantiles(incidents: DataFrame) -> DataFrame:
    """Estimate quantiles of the seconds from incident to last update, per type and overall."""
    delay = seconds_between(F.col("date"), F.col("updated_on"))
    quantiles = F.percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        incidents.filter(F.col("updated_on").isNotNull())
        .select("primary_type", delay.alias("delay"))
        .rollup("primary_type")
        .agg(
            F.count("*").alias("incidents"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
        )
    )


def find_frequent_places(
    incidents: DataFrame, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Find places that account for at least ``min_share`` of the incidents with a non-null block.

    The first pass finds heavy-hitter candidates using ``2 / min_share`` counters per task, with no
    false negatives. The second counts each candidate exactly and all other places as one group.
    """
    block_incidents = incidents.filter(F.col("block").isNotNull()).withColumn(
        "hash", F.xxhash64(*PLACE_KEY)
    )
    [candidates] = block_incidents.freqItems(["hash"], min_share / 2).first()
    place = F.when(F.col("hash").isin(candidates), F.struct(*PLACE_KEY))
    place_counts = block_incidents.groupBy(place.alias("place")).agg(
        F.count("*").alias("incidents")
    )
    summary = place_counts.agg(
        F.collect_list(F.struct("place.*", "incidents")).alias("places"),
        F.sum("incidents").alias("total_incidents"),
    )
    return summary.select(F.inline("places"), "total_incidents").filter(
        F.col("block").isNotNull()
        & (F.col("incidents") / F.col("total_incidents") >= min_share)
    )

"""Analytics over the fact table and the feed: sketches, samples and flags.

Every aggregate here has a bounded per-group state that Spark merges on the
map side (theta sketches, quantile summaries, per-SKU sums), so a hot store
or SKU never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.operators.reports import line_revenue
from tillflow.plans.feed import FeedBatch
from tillflow.schemas import QUARANTINE, REVENUE_TYPE, SALES_FACT
from tillflow.sources.tables import read_table

# Theta sketch size: 2^12 retained hashes, exact up to 4096 distinct ids per
# group and about 1.6% relative standard error above that.
THETA_LG_ENTRIES = 12
# Quantile summary accuracy: rank error at most 1/10000 of a group's rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_transactions(fact: DataFrame, keys=("store_id", "business_date")) -> DataFrame:
    """Estimated distinct transaction ids per group, from mergeable theta sketches."""
    sketch = F.theta_sketch_agg("transaction_id", THETA_LG_ENTRIES)
    return fact.groupBy(*keys).agg(
        F.round(F.theta_sketch_estimate(sketch)).cast("long").alias("est_transactions")
    )


def approx_revenue_quantiles(fact: DataFrame) -> DataFrame:
    """Median and 90th percentile of line revenue per store, with exact row counts."""
    q = F.percentile_approx(line_revenue(), [0.5, 0.9], QUANTILE_ACCURACY)
    per_store = fact.groupBy("store_id").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
    money = "decimal(21,2)"
    return per_store.select(
        "store_id",
        "n_rows",
        F.col("q")[0].cast(money).alias("p50"),
        F.col("q")[1].cast(money).alias("p90"),
    )


def top_skus_by_units(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` SKUs with the most units, ranked from 1 (ties by SKU text)."""
    per_sku = fact.groupBy("sku").agg(F.sum("quantity").cast("long").alias("est_units"))
    order = [F.col("est_units").desc(), F.col("sku").asc()]
    top = per_sku.orderBy(*order).limit(k)
    # The window runs over the k rows left after the limit.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "sku", "est_units")


def sample_per_group(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Up to ``n`` rows per ``key`` drawn uniformly without replacement.

    Each row's key is a hash of its content, the seed and its number among
    equal rows, so the sample does not depend on how files are split. The
    ``n`` smallest keys per group are kept; Spark applies the limit per group on the map side before the
    shuffle, so a large group sends at most ``n`` rows per task.
    """
    w = Window.partitionBy(key).orderBy("_r")
    # Equal rows are counted and then numbered, so that no task has to hold them all.
    return (
        df.groupBy(*df.columns).agg(F.count(F.lit(1)).cast("int").alias("_copies"))
        .select(*df.columns, F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy"))
        .withColumn("_r", F.xxhash64(F.lit(seed), "_copy", *df.columns))
        .withColumn("_n", F.row_number().over(w))
        .filter(F.col("_n") <= n)
        .drop("_r", "_n", "_copy")
    )


def revenue_anomalies(
    fact: DataFrame, threshold: float = 3.0
) -> DataFrame:
    """Store-days whose revenue departs from the store's own history.

    The model of a store-day is the mean and standard deviation of the
    store's revenue over all its earlier trading days; ``history_days`` tells
    how many there are, and a day with fewer than two has no score. A day is
    flagged when its revenue is more than
    ``threshold`` standard deviations away, or when the history is flat and
    the day differs from it.
    """
    daily = fact.groupBy("store_id", "business_date").agg(
        F.sum(line_revenue()).cast(REVENUE_TYPE).alias("revenue")
    )
    w = Window.partitionBy("store_id").orderBy("business_date").rowsBetween(Window.unboundedPreceding, -1)
    rev = F.col("revenue").cast("double")
    scored = daily.select(
        "store_id",
        "business_date",
        "revenue",
        F.avg(rev).over(w).alias("expected_revenue"),
        F.stddev_samp(rev).over(w).alias("_sd"),
        F.count(rev).over(w).alias("history_days"),
    )
    z = (F.col("revenue").cast("double") - F.col("expected_revenue")) / F.col("_sd")
    flat_break = (F.col("_sd") == 0) & (F.col("revenue").cast("double") != F.col("expected_revenue"))
    return scored.select(
        "store_id",
        "business_date",
        "revenue",
        F.round("expected_revenue", 2).alias("expected_revenue"),
        F.when(F.col("_sd") > 0, F.round(z, 3)).alias("z_score"),
        "history_days",
        (F.coalesce(F.abs(z) > threshold, F.lit(False)) | F.coalesce(flat_break, F.lit(False))).alias("is_anomaly"),
    )


def price_outliers(valid: DataFrame, fence: int = 3) -> DataFrame:
    """Valid lines whose unit price lies outside their SKU's interquartile fences.

    Fences are ``q1 - fence*IQR`` and ``q3 + fence*IQR`` of the SKU's prices
    over all valid lines; ``sku_lines`` tells how many lines they rest on.
    """
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    # Grouped by one more column than the join needs, the figures are dealt out
    # again for the join, and Spark can then split a frequent SKU's lines.
    stats = valid.groupBy("sku", F.length("sku").alias("_length")).agg(F.count(F.lit(1)).alias("sku_lines"), q.alias("q")).select(
        "sku",
        "sku_lines",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("sku_median"),
        F.col("q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    stats = stats.select(
        "sku",
        "sku_lines",
        "sku_median",
        (F.col("q1") - F.lit(fence).cast("decimal(3,0)") * iqr).alias("low_fence"),
        (F.col("q3") + F.lit(fence).cast("decimal(3,0)") * iqr).alias("high_fence"),
    )
    joined = valid.join(stats, "sku")
    out = (F.col("price") < F.col("low_fence")) | (F.col("price") > F.col("high_fence"))
    return joined.filter(out).select(
        "source_file",
        "line_no",
        "transaction_id",
        "sku",
        "price",
        F.col("sku_median").cast("decimal(10,2)").alias("sku_median"),
        F.col("low_fence").cast("decimal(12,2)").alias("low_fence"),
        F.col("high_fence").cast("decimal(12,2)").alias("high_fence"),
        F.when(F.col("price") > F.col("high_fence"), F.lit("HIGH")).otherwise(F.lit("LOW")).alias(
            "direction"
        ),
        "sku_lines",
    )


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sales_fact", SALES_FACT)


def approx_store_daily_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct transactions per store per day."""
    return approx_distinct_transactions(_fact(spark, folder))


def approx_line_revenue_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of line revenue per store."""
    return approx_revenue_quantiles(_fact(spark, folder))


def approx_top_skus_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling SKUs by units."""
    return top_skus_by_units(_fact(spark, folder))


def sampled_quarantine_audit_job(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Twenty random quarantined rows per reason (all of them when fewer)."""
    q = read_table(spark, folder, "quarantine_log", QUARANTINE)
    return sample_per_group(q, "error_reason", 20, seed).select(*QUARANTINE.fieldNames())


def revenue_anomaly_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every store-day with its expected revenue, score and anomaly flag."""
    return revenue_anomalies(_fact(spark, folder))


def price_outlier_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid feed lines priced outside their SKU's usual range."""
    return price_outliers(FeedBatch.from_folder(spark, folder).valid)

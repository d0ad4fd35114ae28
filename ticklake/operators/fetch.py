"""Fetch attempts: classify outcomes, decide retries and final states per URL."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..constants import MAX_ATTEMPTS, RETRYABLE_STATUSES


def url_data_type(url):
    """Dataset a URL asks for: klines, fundingrate, trades or unknown, from its path."""
    path = F.try_parse_url(url, F.lit("PATH"))
    return (
        F.when(path.contains("/v5/market/kline"), F.lit("klines"))
        .when(path.contains("funding-rate-list-export"), F.lit("fundingrate"))
        .when(path.endswith(".csv.gz"), F.lit("trades"))
        .otherwise(F.lit("unknown"))
    )


def classify(attempts: DataFrame) -> DataFrame:
    """Outcome per attempt: success, missing (404 on a trade archive), retryable or failed.

    Transport errors (no status) and 408, 429, 500, 502, 503, 504 are retryable.
    """
    status = F.col("http_status")
    outcome = (
        F.when(status.isNull(), F.lit("retryable"))
        .when(status == 200, F.lit("success"))
        .when((status == 404) & (F.col("data_type") == "trades"), F.lit("missing"))
        .when(status.isin(*RETRYABLE_STATUSES), F.lit("retryable"))
        .otherwise(F.lit("failed"))
    )
    return attempts.withColumn("data_type", url_data_type(F.col("url"))).withColumn("outcome", outcome)


def per_url(classified: DataFrame) -> DataFrame:
    """Attempt count, first and last time, last attempt and whether any succeeded, per URL."""
    order = F.struct("requested_at", "attempt_id")
    return classified.groupBy("url").agg(
        F.first("data_type").alias("data_type"),
        F.count(F.lit(1)).alias("attempts"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        F.max((F.col("outcome") == "success").cast("int")).alias("_any_success"),
        F.max_by(F.struct("outcome", "http_status", "requested_at"), order).alias("_last"),
    )


def retry_manifest(classified: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """URLs to request again: last outcome retryable and the attempt budget not spent."""
    return per_url(classified).filter(
        (F.col("_last.outcome") == "retryable") & (F.col("attempts") < max_attempts)
    ).select(
        "url", "data_type", "attempts",
        F.col("_last.http_status").alias("last_status"),
        F.col("_last.requested_at").alias("last_requested_at"),
    )


def final_status(classified: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """done, missing, failed, given_up or pending per URL after all attempts."""
    last = F.col("_last.outcome")
    state = (
        F.when(F.col("_any_success") == 1, F.lit("done"))
        .when(last.isin("missing", "failed"), last)
        .when(F.col("attempts") >= max_attempts, F.lit("given_up"))
        .otherwise(F.lit("pending"))
    )
    return per_url(classified).select("url", "data_type", "attempts", "first_at", "last_at", state.alias("state"))


def latency(classified: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per service host and day: downloads, attempts, retries and seconds from first request to outcome.

    A download ends with an outcome that is not retryable, or with its last allowed attempt.
    """
    order = Window.partitionBy("url").orderBy("requested_at", "attempt_id")
    settled = (F.col("outcome") != "retryable").cast("int")
    runs = classified.withColumn("_run", F.coalesce(F.sum(settled).over(
        order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    place = F.row_number().over(Window.partitionBy("url", "_run").orderBy("requested_at", "attempt_id"))
    downloads = runs.withColumn("_part", F.floor((place - 1) / max_attempts)).groupBy("url", "_run", "_part").agg(
        F.count(F.lit(1)).alias("n"), F.max(settled).alias("settled"),
        F.min("requested_at").alias("first"), F.max("requested_at").alias("last"))
    service = F.when(F.col("url").contains("://"), F.lower(F.regexp_extract("url", "://([^/?#:]*)", 1)))
    seconds = F.when((F.col("settled") == 1) | (F.col("n") == max_attempts),
                     (F.unix_micros("last") - F.unix_micros("first")) / 1_000_000)
    return downloads.select(service.alias("service"), F.to_date("first").alias("day"), "n", seconds.alias("s")).groupBy(
        "service", "day").agg(
        F.count(F.lit(1)).alias("downloads"), F.sum("n").alias("attempts"),
        (F.sum("n") - F.count(F.lit(1))).alias("retries"), F.count("s").alias("finished"),
        F.avg("s").alias("avg_seconds"), F.max("s").alias("max_seconds"))

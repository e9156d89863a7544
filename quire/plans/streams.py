"""Streaming jobs run to completion over a tables folder (available-now trigger)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.streaming import cell_state, quotas, review_fill


def stream_cell_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_state.stream_cell_state(spark, data_dir)


def stream_review_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_fill.stream_review_fill(spark, data_dir)


def stream_quota_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotas.stream_quota_breaches(spark, data_dir)

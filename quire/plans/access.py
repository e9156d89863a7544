"""Entitlement jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import access
from quire.sources.tables import Tables


def project_access(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return access.project_access(t.projects, t.profiles)


def document_access(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return access.document_access(t.doc_catalog, t.projects, t.profiles)


def review_access(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return access.review_access(t.reviews, t.projects, t.profiles)


def chat_access(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return access.chat_access(t.chat_messages, t.projects, t.profiles)


def normalise_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return access.normalise_shares(t.projects, t.reviews, t.profiles)


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return access.roster(t.projects, t.profiles)


def roll_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return access.roll_credits(t.profiles)

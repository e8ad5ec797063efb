"""Usage-statistics and recommendation jobs over a dataset root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from circulation.operators import analytics as an
from circulation.sources import load_db


def usage_statistics_rollup(spark: SparkSession, root: str) -> DataFrame:
    return an.usage_statistics_rollup(load_db(spark, root))


def popular_authors(spark: SparkSession, root: str) -> DataFrame:
    return an.popular_authors(load_db(spark, root))


def member_activity(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return an.member_activity(load_db(spark, root), as_of)


def due_and_hold_reminders(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return an.due_and_hold_reminders(load_db(spark, root), as_of)


def approx_distinct_borrowers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return an.approx_distinct_borrowers_by_month(load_db(spark, root))


def approx_return_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return an.approx_return_delay_quantiles(load_db(spark, root))


def co_borrowing_recommendations(spark: SparkSession, root: str) -> DataFrame:
    from circulation.operators.recommend import co_borrowing_recommendations as recommend

    return recommend(load_db(spark, root))


def hold_pressure(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return an.hold_pressure(load_db(spark, root), as_of)


def overdue_aging(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return an.overdue_aging(load_db(spark, root), as_of)


def staff_desk_activity(spark: SparkSession, root: str) -> DataFrame:
    return an.staff_desk_activity(load_db(spark, root))

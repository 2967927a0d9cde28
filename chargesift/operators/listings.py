"""The geo rule, evaluated against an effective-dated list of high-risk countries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, expr, struct

from chargesift.functions.rules import geo_anomaly
from chargesift.operators.skew import attach, is_broadcastable

_IS_LISTED_SQL = """
    CASE WHEN transaction_country IS NULL THEN NULL
         WHEN periods IS NULL THEN false
         ELSE exists(periods, period ->
             coalesce(period.listed_from <= date_partition, true)
             AND coalesce(date_partition < period.listed_until, true))
    END"""


def with_listed_geo_anomaly(transactions: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``is_listed`` and ``flag_geo_anomaly`` using the listings in effect on each row's date.

    A listing runs from ``listed_from`` (inclusive) to ``listed_until`` (exclusive); null means
    unbounded. Periods are collected into one row per country before the join, so overlaps can't
    duplicate transactions, and ``transactions`` may be a streaming DataFrame.
    """
    periods = listings.groupBy(col("country").alias("transaction_country")).agg(
        collect_set(struct("listed_from", "listed_until")).alias("periods")
    )
    lookup = broadcast(periods) if is_broadcastable(listings) else periods
    return (
        attach(transactions, lookup, ["transaction_country"], "left")
        .withColumn("is_listed", expr(_IS_LISTED_SQL))
        .withColumn("flag_geo_anomaly", geo_anomaly(col("is_listed")))
        .drop("periods")
    )

"""Append-only feeds for downstream teams. Spark's file sink writes each micro-batch exactly once."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from chargesift.functions.rules import high_amount
from chargesift.models.classifier import FraudModel
from chargesift.operators.cleaning import has_event_time, get_valid_rows
from chargesift.operators.listings import with_listed_geo_anomaly
from chargesift.rule_set import STANDARD_RULES, RuleSet
from chargesift.schemas import CLEANED

_IDENTIFYING_COLUMNS = ["batch_id", "transaction_id", "user_id", "timestamp", "amount"]


def create_append_writer(feed_df: DataFrame, path: str) -> DataStreamWriter:
    """Return a streaming writer that appends a feed to a Parquet table."""
    return feed_df.writeStream.format("parquet").option("path", path)


def deduplicate_stream(uploads_df: DataFrame) -> DataFrame:
    """Emit each valid transaction once, on first arrival, dropping duplicates however late they arrive.

    Streaming deduplication shuffles all duplicates of an ID to the same task. To limit skew, each task
    first deduplicates within each Arrow batch, which reduces a retry storm roughly a
    thousandfold. The state store holds only IDs.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["transaction_id"]
            yield batch.take(pc.index_in(pc.unique(ids), value_set=ids))

    valid_df = get_valid_rows(uploads_df).select(CLEANED.names)
    return valid_df.mapInArrow(deduplicate_within_batches, CLEANED).dropDuplicates(
        ["transaction_id"]
    )


def detect_row_rule_alerts(
    uploads_df: DataFrame, listings_df: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Return valid rows flagged by the stateless geo-anomaly or high-amount rule, without deduplicating."""
    return (
        with_listed_geo_anomaly(
            get_valid_rows(uploads_df).filter(has_event_time()), listings_df
        )
        .withColumn("flag_high_amount", high_amount(rules))
        .filter("flag_geo_anomaly OR flag_high_amount")
        .select(
            *_IDENTIFYING_COLUMNS,
            "transaction_country",
            "flag_geo_anomaly",
            "flag_high_amount"
        )
    )


def predict_fraud(uploads_df: DataFrame, model_path: str) -> DataFrame:
    """Predict ``fraud_probability`` for each valid row using a saved model trained on row-level features."""
    model = FraudModel.load(uploads_df.sparkSession, model_path)
    return model.predict(get_valid_rows(uploads_df)).select(
        *_IDENTIFYING_COLUMNS, "is_fraud_label", "fraud_probability"
    )

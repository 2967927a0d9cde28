"""Event-driven job that cleans incoming files, merges them into day partitions and rescores those partitions."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, DoubleType, LongType

from chargesift.analytics.reports import daily_summary
from chargesift.operators.cleaning import DAILY_DEDUP_KEY
from chargesift.plans.runs import RunReport, clean_and_score
from chargesift.plans.stages import Stores
from chargesift.rule_set import STANDARD_RULES, RuleSet
from chargesift.schemas import build_schema
from chargesift.sources.day_store import DayStore

DAILY_REPORT_SCHEMA = build_schema(
    date_partition=DateType(),
    total_txns=LongType(),
    fraud_count=LongType(),
    fraud_rate_pct=DoubleType(),
    total_amount=DoubleType(),
    fraud_amount=DoubleType(),
)


def score_arrivals(
    uploads_df: DataFrame,
    stores: Stores,
    rules: RuleSet = STANDARD_RULES,
    *,
    daily_report: DayStore | None = None,
    stop_requested: Callable[[], bool] | None = None,
    notices: DataFrame | None = None,
) -> DataStreamWriter:
    """Return a writer that updates both stores, and optionally ``daily_report``, from a stream of raw rows.

    The stores are the only state, so late data is never dropped. Micro-batches run sequentially,
    so concurrent uploads can't overwrite each other's partitions. If rows identify their source files,
    :mod:`chargesift.plans.run_files` records them, looking up buckets in the ``notices`` table.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        report = process_micro_batch(
            batch_df, batch_id, stores, rules, stop_requested, notices
        )
        if daily_report and report.scoring.days:
            rescored_df = stores.scored.in_session(batch_df.sparkSession).read(
                report.scoring.days
            )
            daily_report.replace_days(daily_summary(rescored_df))

    return uploads_df.writeStream.foreachBatch(process_batch)


def process_micro_batch(
    batch_df: DataFrame,
    batch_id: int,
    stores: Stores,
    rules: RuleSet = STANDARD_RULES,
    stop_requested: Callable[[], bool] | None = None,
    notices: DataFrame | None = None,
) -> RunReport:
    """Clean and score one micro-batch, updating both stores.

    Rows are deduplicated per day, consistent with the merge across micro-batches. Deduplicating across
    days within a micro-batch would make the result depend on batch boundaries.
    """
    return clean_and_score(
        batch_df,
        stores.in_session(batch_df.sparkSession),
        rules,
        key=DAILY_DEDUP_KEY,
        run_id=f"portion-{batch_id}",
        stop_requested=stop_requested,
        notices=notices,
    )

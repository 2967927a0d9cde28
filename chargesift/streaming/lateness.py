"""Score an unbounded stream at a cost per micro-batch that doesn't grow with the stream's history.

Days are closed per user, once that user's watermark has passed them by more than the allowed delay.
The rules never aggregate across users or days, so the scores of a closed day are final, and no state for
it is kept in memory. Rows that arrive for a closed day are routed to a late-rows table, from which
:func:`backfill_late_rows` backfills them on demand.

Routing depends only on the row and on its user's rows in earlier micro-batches, not on other users,
batch size or processing time. A replay therefore routes every row the same way as the original run.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, datediff, least, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, LongType, StringType

from chargesift.functions.clock import utc_date
from chargesift.functions.parsing import parse_timestamp, parse_upload_date
from chargesift.operators.cleaning import DAILY_DEDUP_KEY, get_valid_rows
from chargesift.operators.skew import attach
from chargesift.plans.runs import RunReport, clean_and_score
from chargesift.plans.stages import Stores
from chargesift.rule_set import STANDARD_RULES, RuleSet
from chargesift.schemas import RAW_SCHEMA, build_schema
from chargesift.scratch import materialize
from chargesift.sources.day_store import (
    COMPRESSION,
    Day,
    DayStore,
    format_day,
    collect_distinct_days,
)
from chargesift.sources.tables import append_to_table, read_table_or_empty
from chargesift.streaming.arrivals import process_micro_batch
from chargesift.streaming.runner import for_each_micro_batch

_LATE_ROWS_SCHEMA = build_schema(
    RAW_SCHEMA, date_partition=DateType(), portion=LongType()
)
_WATERMARK_SCHEMA = build_schema(
    user_id=StringType(), portion=LongType(), reached=DateType()
)
_BACKFILLED_SCHEMA = build_schema(date_partition=DateType(), portion=LongType())


@dataclass(frozen=True)
class Closing:
    """The job's persistent state for handling late data.

    ``diverted`` holds late raw rows by day and micro-batch, and the table at ``absorbed`` the last backfilled
    batch ID per day. ``progress`` records which users' watermarks reached each day, and in which micro-batch.
    """

    diverted: DayStore
    progress: DayStore
    absorbed: str

    @classmethod
    def under(cls, spark: SparkSession, base_dir: str) -> "Closing":
        """Create an instance with all state tables under ``base_dir``."""
        return cls(
            DayStore(spark, f"{base_dir}/diverted", _LATE_ROWS_SCHEMA),
            DayStore(spark, f"{base_dir}/progress", _WATERMARK_SCHEMA, "reached"),
            f"{base_dir}/absorbed",
        )

    def waiting(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Return the late rows pending backfill. Files that are already backfilled aren't opened."""
        offsets_df = (
            read_table_or_empty(self.diverted.spark, self.absorbed, _BACKFILLED_SCHEMA)
            .groupBy(format_day())
            .max("portion")
        )
        batch_id_by_day = create_map(
            *(
                lit(value)
                for day, batch_id in offsets_df.collect()
                for value in (day or "", batch_id)
            )
        )
        last_backfilled_id = batch_id_by_day.cast("map<string, bigint>")[
            coalesce(format_day(), lit(""))
        ]
        return self.diverted.read(days).filter(
            col("portion") > coalesce(last_backfilled_id, lit(-1))
        )


def score_open_days(
    uploads_df: DataFrame,
    stores: Stores,
    state: Closing,
    allowed_delay_days: int = 1,
    max_age_days: int = 7,
    rules: RuleSet = STANDARD_RULES,
) -> DataStreamWriter:
    """Clean and score raw rows whose day is open for their user, and route the rest to the late-rows table.

    Rows must carry their upload partition in ``year``, ``month`` and ``day``. A user's watermark is the latest
    day of their valid rows, each capped at its upload date so that a future date can't close days early. The
    watermark day, the ``allowed_delay_days`` before it and all later days are open. An inactive user's
    watermark doesn't advance, so any row more than ``max_age_days`` older than its upload is also treated as
    late, as is a row missing either date.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        watermark_store = state.progress.in_session(batch_df.sparkSession)
        date_columns = {
            "date_partition": utc_date(parse_timestamp(col("timestamp"))),
            "uploaded_on": parse_upload_date(),
        }
        dated_df = materialize(batch_df.withColumns(date_columns), COMPRESSION)
        is_recent = datediff("uploaded_on", "date_partition") <= max_age_days
        watermarks_df = materialize(
            _get_user_watermarks(
                watermark_store,
                collect_distinct_days(dated_df.filter(is_recent)),
                batch_id,
            )
        )
        is_closed = (
            datediff("reached", "date_partition") > allowed_delay_days
        ).eqNullSafe(True)
        is_open = is_recent.eqNullSafe(True) & ~is_closed
        # A row can only be late for its user's watermark if it is late for the maximum one, so join only those rows.
        max_watermark = lit(
            watermarks_df.agg(F.max("reached").cast("string")).first()[0]
        ).cast("date")
        is_late_candidate = (
            datediff(max_watermark, "date_partition") > allowed_delay_days
        ).eqNullSafe(True)
        candidates_df = materialize(
            attach(
                dated_df.filter(is_late_candidate), watermarks_df, ["user_id"], "left"
            ),
            COMPRESSION,
        )
        routed_df = candidates_df.unionByName(
            dated_df.filter(~is_late_candidate), allowMissingColumns=True
        ).withColumn("is_open", is_open)

        state.diverted.add_portion(routed_df.filter("NOT is_open"), batch_id)
        process_micro_batch(routed_df.filter("is_open"), batch_id, stores, rules)
        _advance_user_watermarks(
            watermark_store,
            get_valid_rows(routed_df.filter("is_open")),
            watermarks_df,
            batch_id,
        )

    return for_each_micro_batch(uploads_df, process_batch)


def backfill_late_rows(
    stores: Stores,
    state: Closing,
    days: Iterable[Day] | None = None,
    rules: RuleSet = STANDARD_RULES,
) -> RunReport:
    """Backfill the pending late rows for the given days (all by default) and mark them as backfilled.

    Run this while the stream is idle. Afterwards, the stores hold those days as if no row had been late.
    """
    pending_df = state.waiting(days)
    report = clean_and_score(pending_df, stores, rules, key=DAILY_DEDUP_KEY)
    append_to_table(
        pending_df.groupBy("date_partition").agg(F.max("portion").alias("portion")),
        state.absorbed,
    )
    return report


def _get_user_watermarks(
    watermark_store: DayStore, days: set[Day], batch_id: int
) -> DataFrame:
    """Return each user's watermark before this batch. Only watermarks after ``min(days)`` can close one of ``days``."""
    later_df = watermark_store.read(
        day for day in watermark_store.days() if days and day > min(days)
    )
    return (
        later_df.filter(col("portion") < batch_id)
        .groupBy("user_id")
        .agg(F.max("reached").alias("reached"))
    )


def _advance_user_watermarks(
    watermark_store: DayStore,
    scored_df: DataFrame,
    watermarks_df: DataFrame,
    batch_id: int,
) -> None:
    """Record the watermarks that advanced. Earlier records are kept so that a retry sees the same state."""
    batch_watermark = F.max(least("date_partition", "uploaded_on"))
    advanced_df = attach(
        scored_df.groupBy("user_id").agg(batch_watermark.alias("now")),
        watermarks_df,
        ["user_id"],
        "left",
    )
    advanced_df = advanced_df.filter("reached IS NULL OR now > reached")
    watermark_store.add_to_set(
        materialize(
            advanced_df.selectExpr(
                "user_id", f"{batch_id}L AS portion", "now AS reached"
            )
        )
    )

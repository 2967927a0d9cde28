"""Data quality reports on incoming data and its impact on the stores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    length,
    max_by,
    struct,
    trim,
    try_parse_json,
    try_variant_get,
    when,
    zeroifnull,
)

from chargesift.functions.clock import date_range_from_offsets
from chargesift.functions.money import sum_totals, exact_sum, plus, round_to_cents
from chargesift.functions.parsing import parse_upload_date
from chargesift.functions.rules import is_flagged
from chargesift.operators.cleaning import (
    DAILY_DEDUP_KEY,
    clean,
    has_event_time,
    is_valid,
    merge,
    normalize_strings,
    cast_fields,
    get_valid_rows,
    version,
)
from chargesift.operators.scoring import score
from chargesift.operators.skew import attach
from chargesift.rule_set import STANDARD_RULES, RuleSet
from chargesift.schemas import STORE_KEY, TRANSACTION_FIELDS, UPLOAD_PARTITION_COLUMNS
from chargesift.scratch import materialize
from chargesift.sources.day_store import collect_distinct_days, day_partition_filter
from chargesift.sources.raw_zone import is_transaction_upload

_JSON_TYPE_SQL = """
    CASE substring_index(schema_of_variant(value), '<', 1)
        WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number'
    END"""
# Merge outcome for each day and transaction ID, based on its stored (old) and incoming (new) versions.
_MERGE_OUTCOME_CONDITIONS = {
    "inserted": "old IS NULL",
    "untouched": "new IS NULL",
    "identical": "new = old",
    "replaced": "new > old",
    "outdated": "new < old",
}


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Profile the top-level fields and types in raw JSON lines to detect schema drift."""
    object_key = col("object_key")
    json_fields = try_variant_get(
        try_parse_json("line_text"), "$", "map<string, variant>"
    )
    return (
        lines.filter(is_transaction_upload(object_key) & object_key.endswith(".json"))
        .select(object_key, explode(json_fields).alias("field_name", "value"))
        .groupBy("field_name", expr(_JSON_TYPE_SQL).alias("json_type"))
        .agg(
            count("*").alias("line_count"),
            count_distinct(object_key).alias("file_count"),
        )
        .withColumn("is_expected", col("field_name").isin(TRANSACTION_FIELDS))
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts and the maximum length of each raw field, per upload day."""
    value = col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        raw.unpivot(UPLOAD_PARTITION_COLUMNS, TRANSACTION_FIELDS, "field_name", "value")
        .groupBy(*UPLOAD_PARTITION_COLUMNS, "field_name", "value")
        .count()
        .groupBy(*UPLOAD_PARTITION_COLUMNS, "field_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(trim(value) == "").alias("blank_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )


def compute_upload_metrics(raw: DataFrame) -> DataFrame:
    """Count the rows read, rejected, dropped as duplicates and loaded when each upload is cleaned in isolation."""
    # Deduplication keeps the latest record, so the maximum date gives its partition without shuffling full rows.
    txn_stats = (
        cast_fields(raw)
        .withColumn("is_valid", is_valid())
        .groupBy("batch_id", "transaction_id")
        .agg(
            count("*").alias("copies"),
            count_if("is_valid").alias("valid_copies"),
            expr("max(date_partition) FILTER (WHERE is_valid)").alias("survivor_day"),
        )
    )
    is_loaded = col("valid_copies") > 0
    return txn_stats.groupBy("batch_id").agg(
        F.sum("copies").alias("rows_read"),
        (F.sum("copies") - F.sum("valid_copies")).alias("rows_invalid"),
        (F.sum("valid_copies") - count_if(is_loaded)).alias("rows_duplicate"),
        count_if(is_loaded).alias("rows_loaded"),
        count_if(is_loaded & col("survivor_day").isNull()).alias("rows_undated"),
        count_distinct("survivor_day").alias("days_touched"),
    )


def find_duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Return transactions with multiple valid records, and the fields in which those records differ."""
    valid_txns = get_valid_rows(raw)
    duplicate_ids = (
        valid_txns.groupBy("transaction_id")
        .agg(count("*").alias("copies"), count_distinct("batch_id").alias("batches"))
        .filter("copies > 1")
    )

    def build_conflict_sql(name: str) -> str:
        return f"if(min({name}) <> max({name}) OR count({name}) BETWEEN 1 AND count(*) - 1, '{name}', NULL)"

    differing_fields_sql = (
        f"concat_ws(',', {', '.join(map(build_conflict_sql, TRANSACTION_FIELDS[1:]))})"
    )
    return (
        attach(valid_txns, duplicate_ids, ["transaction_id"])
        .select(*TRANSACTION_FIELDS, "copies", "batches")
        .distinct()
        .groupBy("transaction_id", "copies", "batches")
        .agg(
            count("*").alias("versions"),
            expr(differing_fields_sql).alias("differing_fields"),
        )
    )


def count_late_arrivals(raw: DataFrame) -> DataFrame:
    """Count valid rows by upload date and by the number of days between event and upload."""
    upload_date = parse_upload_date()
    days_late = datediff(upload_date, "date_partition")
    return (
        get_valid_rows(raw)
        .groupBy(*UPLOAD_PARTITION_COLUMNS, "date_partition")
        .agg(count("*").alias("txns"), exact_sum().alias("amount"))
        .groupBy(upload_date.alias("upload_date"), days_late.alias("days_late"))
        .agg(
            F.sum("txns").alias("row_count"),
            round_to_cents(sum_totals("amount")).alias("total_amount"),
        )
        .withColumn(
            "share_of_upload",
            col("row_count")
            / F.sum("row_count").over(Window.partitionBy("upload_date")),
        )
    )


def compute_daily_coverage(cleaned: DataFrame) -> DataFrame:
    """Count rows for every calendar day from the first stored date to the last, including empty days."""
    daily_counts = (
        cleaned.filter("date_partition IS NOT NULL").groupBy("date_partition").count()
    )
    date_bounds = daily_counts.agg(
        F.min("date_partition").alias("first"), F.max("date_partition").alias("last")
    )
    calendar = date_bounds.select(
        explode(date_range_from_offsets("first", 0, datediff("last", "first"))).alias(
            "date_partition"
        )
    )
    return (
        calendar.unionByName(daily_counts, allowMissingColumns=True)
        .groupBy("date_partition")
        .agg(zeroifnull(F.sum("count")).alias("row_count"))
        .withColumn("has_data", col("row_count") > 0)
    )


def find_cross_day_duplicates(cleaned: DataFrame) -> DataFrame:
    """Return transaction IDs found in multiple date partitions, with the amount overcounted by all but the latest."""
    latest_amount = max_by("amount", "date_partition")
    return (
        cleaned.filter("date_partition IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            count("*").alias("day_count"),
            F.min("date_partition").alias("first_day"),
            F.max("date_partition").alias("last_day"),
            latest_amount.alias("latest_amount"),
            exact_sum().alias("all_days"),
        )
        .filter("day_count > 1")
        .withColumn(
            "excess_amount", round_to_cents(plus("all_days", -col("latest_amount")))
        )
        .drop("all_days")
    )


def preview_merge(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Count the rows per day that cleaning and upserting ``raw`` would insert, replace or leave unchanged.

    Partitions with no incoming rows are counted without being joined, so a long history adds little cost.
    """
    is_affected_partition = day_partition_filter(
        collect_distinct_days(cast_fields(raw))
    )
    # Wrap the join key in a struct so that null dates match each other.
    join_key = struct(*DAILY_DEDUP_KEY).alias("key")
    row_version = version(DAILY_DEDUP_KEY)
    existing = stored.filter(is_affected_partition).select(
        join_key, row_version.alias("old")
    )
    incoming = clean(raw).select(join_key, row_version.alias("new"))
    merge_outcomes = existing.join(incoming, "key", "full").selectExpr(
        "key.date_partition",
        *[
            f"{condition} AS {outcome}"
            for outcome, condition in _MERGE_OUTCOME_CONDITIONS.items()
        ],
    )
    unaffected = stored.filter(~is_affected_partition).selectExpr(
        "date_partition", "true AS untouched"
    )
    return (
        merge_outcomes.unionByName(unaffected, allowMissingColumns=True)
        .groupBy("date_partition")
        .agg(
            *[count_if(outcome).alias(outcome) for outcome in _MERGE_OUTCOME_CONDITIONS]
        )
    )


def preview_score_changes(
    stored: DataFrame, raw: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Return stored transactions whose counts or score would change if ``raw`` were cleaned and upserted.

    Only date partitions present in both inputs can change, so only those are scored.
    """
    late_arrivals = materialize(
        clean(raw).filter(day_partition_filter(collect_distinct_days(stored) - {None}))
    )
    existing = stored.filter(day_partition_filter(collect_distinct_days(late_arrivals)))
    merged = materialize(merge(existing, late_arrivals))
    metric_cols = ["txn_count_10min", "merchant_repeat_count", "fraud_score"]

    def compute_score_metrics(cleaned: DataFrame, alias: str) -> DataFrame:
        metrics = struct(*metric_cols, is_flagged().alias("flagged"))
        return score(cleaned, rules).select(*STORE_KEY, metrics.alias(alias))

    return (
        compute_score_metrics(existing, "old")
        .join(compute_score_metrics(merged, "new"), STORE_KEY)
        .filter("old <> new")
        .selectExpr(
            *STORE_KEY,
            *[
                f"{side}.{name} AS {side}_{name}"
                for name in metric_cols
                for side in ("old", "new")
            ],
            "CASE WHEN old.flagged = new.flagged THEN 'none' WHEN new.flagged THEN 'raised' ELSE 'cleared' END"
            " AS flag_change",
        )
    )


def preview_normalization_changes(
    cleaned: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Return transactions whose flag would change if case and whitespace were normalized before scoring.

    The rules compare strings exactly, so a payment from ``ng`` bypasses the geo rule. ``effect`` is
    ``missed`` when unnormalized values suppress an alert, and ``spurious`` when they trigger one.
    Only user-days with at least one unnormalized row are scored, since no others can change.
    """
    string_cols = ["user_id", "merchant", "transaction_country", "user_home_country"]
    detail_cols = [*string_cols, "amount", "is_fraud_label"]
    user_day_keys = ["user_id", "date_partition"]
    txns = cleaned.filter(has_event_time()).select(
        *STORE_KEY, "timestamp", *detail_cols
    )
    normalized_txns = normalize_strings(txns.withColumn("sent", struct(*string_cols)))
    affected_user_days = (
        normalized_txns.filter(col("sent") != struct(*string_cols))
        .select(user_day_keys)
        .distinct()
    )
    affected_txns = attach(
        normalized_txns, affected_user_days, user_day_keys, "left_semi"
    ).withColumns({name: col("sent")[name] for name in string_cols})
    affected_txns = materialize(affected_txns.drop("sent"))
    original_scores = score(affected_txns, rules).select(
        *STORE_KEY, *detail_cols, "fraud_score", is_flagged().alias("flagged")
    )
    normalized_scores = score(normalize_strings(affected_txns), rules).select(
        *STORE_KEY,
        col("fraud_score").alias("tidy_score"),
        is_flagged().alias("flagged_if_tidy"),
    )
    return (
        original_scores.join(normalized_scores, STORE_KEY)
        .filter("flagged <> flagged_if_tidy")
        .withColumn("effect", when(col("flagged"), "spurious").otherwise("missed"))
        .drop("flagged", "flagged_if_tidy")
    )

"""Point-in-time backtest of a blocklist built from fraud reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from chargesift.operators.ordered import with_running_totals
from chargesift.operators.skew import attach
from chargesift.operators.verdicts import (
    get_final_verdicts,
    get_verdict_changes,
    with_final_labels,
)
from chargesift.schemas import STORE_KEY
from chargesift.scratch import materialize

_ENTITY_TYPES = ("card", "device", "ip")
# Key of a blocklist entry. The last four digits identify a card only in combination with its holder.
_ENTRY_KEY_COLUMNS = ["kind", "holder", "value"]
_UNPIVOT_ENTRIES_SQL = """
    stack(3, 'card', user_id, card_last4, 'device', '', device_id, 'ip', '', ip_address) AS (kind, holder, value)"""


def find_blocklist_hits(scored: DataFrame, reports: DataFrame) -> DataFrame:
    """Return transactions whose card, device or IP address had known fraud at the time, with a count for each.

    A fraud counts strictly after both the transaction and its verdict, until the verdict is overturned.
    Verdict changes and transactions are unioned into one timeline per card, device and IP address, where
    a running sum gives the counts without a self-join. ``final_label`` is the final fraud label of the
    transaction itself.
    """
    detail_cols = [*STORE_KEY, "user_id", "amount", "is_flagged_fraud"]
    txns = materialize(
        scored.select(
            *detail_cols,
            "is_fraud_label",
            "timestamp",
            "card_last4",
            "device_id",
            "ip_address",
        )
    )
    verdict_changes = materialize(
        attach(txns, get_verdict_changes(reports), ["transaction_id"])
        .selectExpr(
            _UNPIVOT_ENTRIES_SQL,
            "greatest(timestamp, reported_at) AS timestamp",
            "change",
        )
        .filter("value IS NOT NULL")
    )
    entity_txns = attach(
        txns.selectExpr(*STORE_KEY, "timestamp", _UNPIVOT_ENTRIES_SQL),
        verdict_changes.select(_ENTRY_KEY_COLUMNS).distinct(),
        _ENTRY_KEY_COLUMNS,
    )
    # Transactions have a null change and nulls sort first, so changes at the same timestamp are not counted.
    timeline = entity_txns.unionByName(verdict_changes, allowMissingColumns=True)
    count_exprs = [
        F.sum(expr(f"if(kind = '{entity_type}', frauds, 0)")).alias(
            f"{entity_type}_frauds"
        )
        for entity_type in _ENTITY_TYPES
    ]
    hits = (
        with_running_totals(
            timeline,
            _ENTRY_KEY_COLUMNS,
            ["timestamp", "change"],
            {"frauds": col("change")},
        )
        .filter("change IS NULL AND frauds > 0")
        .groupBy(STORE_KEY)
        .agg(*count_exprs)
    )
    labelled_hits = with_final_labels(
        txns.join(hits, STORE_KEY), get_final_verdicts(reports)
    )
    return labelled_hits.selectExpr(
        *detail_cols,
        "is_fraud_label AS final_label",
        *(f"{entity_type}_frauds" for entity_type in _ENTITY_TYPES),
    )

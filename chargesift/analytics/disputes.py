"""Detect transactions that are likely to be disputed, whether or not a rule flags them."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lag, struct, unix_seconds

from chargesift.functions.clock import MINUTE
from chargesift.functions.money import (
    TOTAL_COMPONENTS,
    to_exact_total,
    plus,
    round_to_cents,
)
from chargesift.operators.cleaning import has_event_time
from chargesift.operators.ordered import with_lookback_columns, with_running_totals
from chargesift.operators.skew import attach
from chargesift.schemas import HISTORY_ORDER, STORE_KEY


def detect_duplicate_charges(
    cleaned: DataFrame, within_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Return charges made shortly after one with the same card, merchant and amount but a different ID.

    A terminal that retries with a new ID bypasses deduplication, so the user is charged twice.
    """
    purchase_keys = ["user_id", "card_last4", "merchant", "amount"]
    charges = cleaned.filter(has_event_time() & (col("amount") > 0)).dropna(
        subset=purchase_keys
    )

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_transaction_id": lag("transaction_id").over(window),
            "gap_seconds": unix_seconds("timestamp")
            - unix_seconds(lag("timestamp").over(window)),
        }

    return (
        with_lookback_columns(
            charges.select(*STORE_KEY, *purchase_keys, "timestamp"),
            purchase_keys,
            HISTORY_ORDER,
            1,
            build_lag_columns,
        )
        .filter(
            (col("previous_transaction_id") != col("transaction_id"))
            & (col("gap_seconds") <= within_seconds)
        )
        .drop("timestamp")
    )


def detect_excess_refunds(cleaned: DataFrame) -> DataFrame:
    """Return refunds that exceed what the user has paid the merchant so far, net of earlier refunds.

    ``prior_balance`` is that net payment, and ``uncovered_amount`` is the part of the refund exceeding it.
    The original purchase may simply predate the stored data. This is likely when ``earlier_purchases``
    is zero and ``history_days``, the days from the first stored date to the refund, is small.
    """
    account_keys = ["user_id", "merchant"]
    dated_txns = cleaned.filter(has_event_time())
    merchant_txns = dated_txns.filter(col("merchant").isNotNull())
    refunded_accounts = (
        merchant_txns.filter("amount < 0").select(account_keys).distinct()
    )
    account_txns = attach(
        merchant_txns.select(*STORE_KEY, *account_keys, "timestamp", "amount"),
        refunded_accounts,
        account_keys,
        "left_semi",
    )
    running_total_exprs = {
        component: to_exact_total()[component] for component in TOTAL_COMPONENTS
    } | {"earlier_purchases": (col("amount") > 0).cast("int")}
    balance = struct(*TOTAL_COMPONENTS)
    return (
        with_running_totals(
            account_txns, account_keys, HISTORY_ORDER, running_total_exprs
        )
        .filter((col("amount") < 0) & (col("decimal") + col("vast") < 0))
        .select(
            *STORE_KEY,
            *account_keys,
            "amount",
            round_to_cents(plus(balance, -col("amount"))).alias("prior_balance"),
            F.abs(
                greatest(round_to_cents(balance), round_to_cents(to_exact_total()))
            ).alias("uncovered_amount"),
            "earlier_purchases",
            datediff(
                "date_partition", dated_txns.agg(F.min("date_partition")).scalar()
            ).alias("history_days"),
        )
    )

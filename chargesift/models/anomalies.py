"""Unsupervised anomaly detection for transactions.

Uses the histogram-based outlier score (HBOS) of Goldstein and Dengel: each feature of a transaction
is binned, and the score sums the negative log frequencies of those bins. Fitting takes one aggregation.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, struct

from chargesift.operators.cleaning import has_event_time
from chargesift.operators.ordered import top_n_per_group
from chargesift.operators.skew import attach
from chargesift.schemas import STORE_KEY
from chargesift.scratch import materialize

# Each feature is an integer clamped to this many bins, which bounds the model's size.
_NUM_BINS = 256
_FEATURE_EXPRESSIONS = {
    # Log-scaled amount with two bins per doubling, and a separate bin for refunds.
    "size": "if(amount < 0, 0, 1 + 2 * magnitude)",
    # Deviation from the user's typical amount, on a log2 scale.
    "deviation": "32.5 + magnitude - usual_magnitude",
    # Domestic transactions share one bin; foreign ones are binned by a hash of the country.
    "place": f"""if(upper(trim(transaction_country)) <> upper(trim(user_home_country)),
                    1 + pmod(xxhash64(upper(trim(transaction_country))), {_NUM_BINS - 1}), 0)""",
    "hour": "pmod(unix_seconds(timestamp), 86400) div 3600",
}
_QUANTILE_ERROR = 0.0005


def score_anomalies(cleaned: DataFrame, percent_anomalous: int = 2) -> DataFrame:
    """Compute ``anomaly_score`` for rows with an event time; ``is_anomaly`` flags exactly the top ``percent_anomalous``%."""
    transactions = cleaned.filter(has_event_time()).withColumn(
        "magnitude", F.expr("least(log2(1 + abs(amount)), 64)")
    )
    user_baselines = transactions.groupBy("user_id").agg(
        avg(col("magnitude").cast("decimal(8, 6)")).alias("usual_magnitude")
    )
    bin_exprs = [
        f"int(least(greatest({expr}, 0), {_NUM_BINS - 1})) AS {name}"
        for name, expr in _FEATURE_EXPRESSIONS.items()
    ]
    binned = materialize(
        attach(transactions, user_baselines, ["user_id"]).selectExpr(
            *STORE_KEY, "user_id", "is_fraud_label", *bin_exprs
        )
    )

    bin_counts = {name: [0] * _NUM_BINS for name in _FEATURE_EXPRESSIONS}
    histograms = (
        binned.unpivot([], list(_FEATURE_EXPRESSIONS), "trait", "bin")
        .groupBy("trait", "bin")
        .count()
    )
    for feature, bin_index, count in histograms.collect():
        bin_counts[feature][bin_index] = count
    num_rows = sum(bin_counts["hour"])
    score_terms = [
        f"ln({num_rows}D / array({', '.join(map(str, bin_counts[name]))})[{name}])"
        for name in _FEATURE_EXPRESSIONS
    ]
    scored = binned.withColumn("anomaly_score", F.expr(" + ".join(score_terms))).drop(
        *_FEATURE_EXPRESSIONS
    )
    return _flag_top_anomalies(
        scored, num_rows, ceil(num_rows * percent_anomalous / 100)
    )


def _flag_top_anomalies(
    scored: DataFrame, num_rows: int, num_anomalies: int
) -> DataFrame:
    """Add ``is_anomaly``, true for the ``num_anomalies`` highest-scoring rows, with ties broken by key."""
    if not num_anomalies:
        return scored.withColumn("is_anomaly", lit(False))
    # A quantile with bounded rank error gives a lower bound on the top scores, so only rows reaching it are sorted.
    safe_quantile = max(1 - (num_anomalies + 1) / num_rows - 4 * _QUANTILE_ERROR, 0.0)
    [min_score] = scored.approxQuantile(
        "anomaly_score", [safe_quantile], _QUANTILE_ERROR
    )
    candidates = scored.filter(col("anomaly_score") >= min_score).select(
        *STORE_KEY, "anomaly_score"
    )
    top_anomalies = top_n_per_group(
        candidates, [], [desc("anomaly_score"), *STORE_KEY], num_anomalies, "place"
    )
    sort_key = struct((-col("anomaly_score")).alias("usualness"), *STORE_KEY)
    return scored.withColumn(
        "is_anomaly", sort_key <= top_anomalies.agg(F.max(sort_key)).scalar()
    )

"""A random forest fraud classifier with features defined as SQL expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, zeroifnull
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StringType

from chargesift.operators.ordered import with_running_totals
from chargesift.rule_set import STANDARD_RULES
from chargesift.schemas import build_schema
from chargesift.scratch import materialize
from chargesift.sources.tables import create_single_row_df

# Unlike the rules, the model normalizes the case and padding of country codes.
_COUNTRY = "upper(trim(transaction_country))"
_HOME = "upper(trim(user_home_country))"

# Every feature has low cardinality, which keeps the number of distinct training examples small.
AMOUNT_LEVEL = "if(amount < 0, -1, least(floor(2 * log2(1 + amount)), 40))"
TIME_OF_DAY = "pmod(unix_seconds(timestamp), 86400) div 7200"
FOREIGN_COUNTRY = f"if({_COUNTRY} <> {_HOME}, ascii({_COUNTRY}) % 32 * 32 + ascii(substr({_COUNTRY}, 2)) % 32, 0)"
VELOCITY_LEVEL = "floor(2 * log2(txn_count_10min))"
# Stateless features that depend on a single transaction, so they can be computed on a stream.
ROW_FEATURES = (
    AMOUNT_LEVEL,
    TIME_OF_DAY,
    f"{_COUNTRY} <> {_HOME}",
    f"{_COUNTRY} <> {_HOME} AND {_COUNTRY} IN {STANDARD_RULES.risky_countries}",
    FOREIGN_COUNTRY,
)
# The row features, plus those that scoring derives from the user's other transactions that day.
SCORED_FEATURES = (
    *ROW_FEATURES,
    VELOCITY_LEVEL,
    "merchant_repeat_count",
    "fraud_score",
)

# Sentinel for null features, lower than any valid value.
_MISSING_VALUE = -2.0
_MIN_ROWS_PER_LEAF = 5
_SETTINGS_SCHEMA = build_schema(
    features=ArrayType(StringType()), base_rate=DoubleType(), has_forest=BooleanType()
)


@dataclass(frozen=True)
class FraudModel:
    """A trained model. If the training data lacks either class, it has no forest and predicts the base rate."""

    features: Sequence[str]
    base_rate: float
    forest: RandomForestClassificationModel | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudModel":
        """Load a model saved by :func:`train`."""
        settings = spark.read.schema(_SETTINGS_SCHEMA).json(f"{path}/settings").first()
        forest = (
            RandomForestClassificationModel.load(f"{path}/forest")
            if settings.has_forest
            else None
        )
        return cls(settings.features, settings.base_rate, forest)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a non-null ``fraud_probability`` column. ``df`` may be a streaming DataFrame."""
        if self.forest is None:
            return df.withColumn("fraud_probability", lit(self.base_rate))
        predictions = self.forest.transform(
            df.withColumn(
                "features", array_to_vector(_build_feature_array(self.features))
            )
        )
        return predictions.select(
            *df.columns, vector_to_array("probability")[1].alias("fraud_probability")
        )


def train(
    df: DataFrame,
    features: Sequence[str],
    path: str,
    num_trees: int = 20,
    max_depth: int = 7,
) -> None:
    """Fit a model on the labelled rows and save it, with its feature expressions, to a new directory.

    The input is read once: rows with the same features and label are aggregated into one weighted
    training example. Trees differ only in the feature subset sampled at each split.
    """
    label = col("is_fraud_label").cast("double").alias("label")
    example_counts = (
        df.filter("is_fraud_label IS NOT NULL")
        .groupBy(_build_feature_array(features).alias("levels"), label)
        .count()
    )
    examples = materialize(example_counts).withColumn(
        "features", array_to_vector("levels")
    )
    num_rows, num_frauds = examples.agg(
        F.sum("count"), F.sum(col("count") * col("label"))
    ).first()
    base_rate = num_frauds / num_rows if num_rows else 0.0
    has_forest = 0 < base_rate < 1
    if has_forest:
        RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            maxBins=64,
            weightCol="count",
            minWeightFractionPerNode=min(_MIN_ROWS_PER_LEAF / num_rows, 0.1),
            bootstrap=False,
            featureSubsetStrategy="sqrt",
            seed=0,
        ).fit(examples).save(f"{path}/forest")
    settings = {
        "features": list(features),
        "base_rate": base_rate,
        "has_forest": has_forest,
    }
    create_single_row_df(df.sparkSession, settings, _SETTINGS_SCHEMA).write.json(
        f"{path}/settings"
    )


def compute_ranking_metrics(
    df: DataFrame,
    score_columns: Sequence[str],
    label_column: str = "is_fraud_label",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the mean and AUC of each of ``score_columns`` over each group's labelled rows. Null scores count as 0.

    The AUC is the probability that a fraudulent row outranks a legitimate one, with ties counting as half.
    """
    is_fraud = col(label_column)
    group_columns = [*keys, "ranker"]
    counts_by_score = (
        df.filter(is_fraud.isNotNull())
        .select(
            *keys,
            is_fraud,
            *[zeroifnull(name).cast("double").alias(name) for name in score_columns],
        )
        .unpivot([*keys, label_column], list(score_columns), "ranker", "level")
        .groupBy(*group_columns, "level")
        .agg(count_if(is_fraud).alias("frauds"), count_if(~is_fraud).alias("legits"))
    )
    return (
        with_running_totals(
            counts_by_score, group_columns, ["level"], {"through": col("legits")}
        )
        .withColumn("outranked", col("through") - col("legits") / 2)
        .groupBy(group_columns)
        .agg(
            F.sum("frauds").alias("labelled_fraud"),
            F.sum("legits").alias("labelled_legit"),
            expr("sum(level * (frauds + legits)) / sum(frauds + legits)").alias(
                "mean_value"
            ),
            expr(
                "try_divide(sum(frauds * outranked), double(sum(frauds)) * sum(legits))"
            ).alias("auc"),
        )
    )


def _build_feature_array(features: Sequence[str]) -> Column:
    return expr(
        f"array({', '.join(f'coalesce(double({feature}), {_MISSING_VALUE}D)' for feature in features)})"
    )

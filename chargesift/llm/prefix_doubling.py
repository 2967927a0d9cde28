"""Distributed prefix doubling: group suffixes by common prefix in O(log(prefix length)) iterations.

This is the suffix-array construction of Manber and Myers, with the discarding optimization of Dementiev
et al., "Better External Memory Suffix Array Construction". A suffix's rank identifies its first
``prefix_length`` symbols. Pairing it with the rank at an offset, then sorting and reranking the pairs,
doubles the prefix length. A suffix drops out once it is unique or its prefix length reaches its threshold.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, when

from chargesift.operators.skew import attach
from chargesift.scratch import materialize, materialize_and_count, release

_RANK_PAIR_COLUMNS = ["rank", "next_rank", "offset"]


def find_shared_prefixes(suffixes: DataFrame) -> list[DataFrame]:
    """Find suffixes that share their first ``threshold`` symbols with another suffix.

    ``suffixes`` must have a ``position`` that is consecutive within each text, the ``rank`` of the symbol at
    that position, and a ``threshold`` that stays within the text and decreases by at most one per position.
    ``uses`` is a pre-aggregated symbol count: in each group of suffixes with the same symbol that the caller
    counted together, one row holds the count and the others hold 0. Other columns are passed through.

    Returns one DataFrame per iteration; the ``settled`` rows form the result. Equal prefixes share a ``rank``,
    their lowest start position, and ``copies`` counts their occurrences. The caller must release the DataFrames.
    """
    ranked = materialize(_discard_unique_symbols(suffixes))
    iteration_dfs = []
    prefix_length = 1
    initial_ranks, unsettled = ranked, True
    while unsettled:
        pairs = materialize(_pair_ranks(ranked, prefix_length))
        prefix_length *= 2
        reranked = _rerank(pairs).withColumn(
            "settled", col("threshold") <= prefix_length
        )
        ranked, unsettled = materialize_and_count(reranked, "NOT settled")
        iteration_dfs.append(ranked)
        release(initial_ranks, pairs)
    return iteration_dfs


def _discard_unique_symbols(suffixes: DataFrame) -> DataFrame:
    """Drop suffixes whose first symbol is unique, which removes most rows in a single shuffle.

    Rows already included in another row's count are salted to avoid skew.
    """
    rank_window = Window.partitionBy("rank", "salt")
    return (
        suffixes.withColumn("salt", when(col("uses") == 0, col("position")))
        .withColumn("uses", F.sum("uses").over(rank_window))
        .filter("uses <> 1")
        .drop("uses", "salt")
        .withColumn("settled", lit(False))
    )


def _pair_ranks(ranked: DataFrame, prefix_length: int) -> DataFrame:
    """Join each unsettled suffix to the rank up to ``prefix_length`` positions ahead.

    The final pair overlaps so that it ends exactly at the threshold. The inner join drops suffixes whose
    partner was discarded, since they must be unique too.
    """
    next_ranks = ranked.selectExpr("position AS partner", "rank AS next_rank")
    return (
        ranked.filter("NOT settled")
        .withColumn(
            "offset", least(lit(prefix_length), col("threshold") - prefix_length)
        )
        .withColumn("partner", col("position") + col("offset"))
        .join(next_ranks, "partner")
        .drop("partner", "copies", "settled")
    )


def _rerank(pairs: DataFrame) -> DataFrame:
    """Assign a new rank to each repeated rank pair and drop unique pairs.

    Counts are partially aggregated before the shuffle, and ranks are attached with a sort-merge join, which
    splits skewed partitions.
    """
    new_ranks = pairs.groupBy(_RANK_PAIR_COLUMNS).agg(
        F.min("position").alias("name"), count("*").alias("copies")
    )
    return (
        attach(pairs, new_ranks.filter("copies > 1"), _RANK_PAIR_COLUMNS)
        .drop(*_RANK_PAIR_COLUMNS)
        .withColumnRenamed("name", "rank")
    )

"""Tests for reconciling the cleaned and scored stores."""

from datetime import date

from chargesift import clean, score
from chargesift.plans.audit import compare_stores
from chargesift.session import session_settings
from tests.test_traffic import uploads


def count_shuffled_rows(plan):
    node_type = plan.getClass().getSimpleName()
    row_count = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if node_type == "ShuffleExchangeExec"
        else 0
    )
    return row_count + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_partitions_in_only_one_store_are_counted_without_join(spark, stores):
    orphaned_df = uploads(spark, 1000, 1000, date(2026, 3, 14))
    unscored_df = uploads(spark, 2000, 2000, date(2026, 3, 16))
    stores.scored.replace_days(score(clean(uploads(spark, 0, 10).union(orphaned_df))))
    stores.cleaned.replace_days(
        clean(
            uploads(spark, 1, 6)
            .union(uploads(spark, 7, 5, amount=20))
            .union(unscored_df)
        )
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        comparison_df = compare_stores(stores)
        metrics_by_day = {
            str(day): tuple(metrics) for day, *metrics in comparison_df.collect()
        }
    assert metrics_by_day == {
        "2026-03-14": (0, 0, 0, 1000, False),
        "2026-03-15": (6, 2, 3, 1, True),
        "2026-03-16": (0, 2000, 0, 0, True),
    }
    assert (
        0 < count_shuffled_rows(comparison_df._jdf.queryExecution().executedPlan()) < 50
    )

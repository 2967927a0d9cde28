"""Check that the standard reports return the same results via SQL on a catalog table and the DataFrame API."""

import pytest

from chargesift.analytics import reports
from chargesift.analytics.sql_reports import REPORTS, run_report
from chargesift.queries.common import create_stores_with_history
from chargesift.sources.catalog import register_store
from tests.support import assert_same_rows, get_executed_plan, collect_tuples

TABLE = "reported_transactions"


@pytest.fixture(scope="module")
def scored(spark, awkward_dir):
    store = create_stores_with_history(spark, awkward_dir).scored
    register_store(store, TABLE)
    return store.read()


@pytest.mark.parametrize("name", REPORTS)
def test_sql_and_dataframe_reports_match(spark, scored, name):
    sql_result = run_report(spark, name, TABLE)
    df_result = getattr(reports, name)(scored)
    assert sql_result.dtypes == df_result.dtypes
    assert_same_rows(
        collect_tuples(sql_result),
        collect_tuples(df_result),
        in_order=name != "high_value_flagged",
    )


def test_high_value_report_sorts_by_amount_descending(spark, scored):
    for report in (
        run_report(spark, "high_value_flagged", TABLE),
        reports.high_value_flagged(scored),
    ):
        sort_keys = collect_tuples(report.selectExpr("-amount", "transaction_id"))
        assert sort_keys and sort_keys == sorted(sort_keys)


def test_date_range_prunes_partitions(spark, scored):
    date_range = "2026-03-14", "2026-03-15"
    for report in (
        run_report(spark, "daily_summary", TABLE, *date_range),
        reports.daily_summary(scored, *date_range),
    ):
        assert [str(row[0]) for row in collect_tuples(report)] == [
            "2026-03-15",
            "2026-03-14",
        ]
        assert "PartitionFilters: [isnotnull(date_partition" in get_executed_plan(
            report
        )


def test_high_value_filter_is_pushed_down(scored):
    assert "GreaterThan(amount,5000.0)" in get_executed_plan(
        reports.high_value_flagged(scored)
    )

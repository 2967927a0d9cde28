"""Tests for landing and reading upload files in the raw zone. The malformed lines are synthetic."""

from chargesift.schemas import LANDED_SCHEMA, TRANSACTION_FIELDS
from chargesift.sources.raw_zone import (
    write_landed,
    read_landed,
    read_uploads,
    read_zone,
)
from tests.support import (
    assert_same_rows,
    collect_by_id,
    make_df,
    records,
    collect_tuples,
    make_raw_row,
    write_lines,
)

HEADER = ",".join(TRANSACTION_FIELDS)


def test_landing_appends_files_without_data_loss(spark, tmp_path):
    partition_values = {"year": "2026", "month": "03", "day": "05"}
    first_batch = [
        make_raw_row("a", merchant=' two\nlines, "文" ', currency="", card_last4="0042")
        | partition_values
    ] * 2
    second_batch = [make_raw_row(None, "soon", "n/a") | partition_values]
    write_landed(make_df(spark, first_batch, LANDED_SCHEMA), str(tmp_path))
    existing_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("raw/transactions/year=2026/month=03/day=05/*.json")
    }
    write_landed(make_df(spark, second_batch, LANDED_SCHEMA), str(tmp_path))

    assert existing_files and all(
        path.read_bytes() == content for path, content in existing_files.items()
    )
    assert_same_rows(
        collect_tuples(read_landed(spark.read, str(tmp_path))),
        [tuple(row.values()) for row in first_batch + second_batch],
    )


def test_reads_only_transaction_uploads(spark, tmp_path):
    included_keys = [
        "raw/transactions/year=2026/a.json",
        "replay/raw/transactions_old/b c.json",
    ]
    excluded_keys = [
        "raw/refunds/a.json",
        "RAW/Transactions/a.json",
        "raw/transactions/notes.txt",
    ]
    for key in included_keys + excluded_keys:
        write_lines(tmp_path / key, [make_raw_row(key)])
    write_lines(tmp_path / "raw/transactions/c.csv", [HEADER, "from csv" + "," * 12])

    assert set(collect_by_id(read_zone(spark.read, str(tmp_path)), "amount")) == {
        *included_keys,
        "from csv",
    }


def test_malformed_json_is_captured_in_bad_line_column(spark, tmp_path):
    malformed_lines = ['{"transaction_id": "cut", "amou', "connection reset"]
    valid_record = {
        "extra": {"a": 1},
        "amount": 12.5,
        "is_fraud_label": True,
        "transaction_id": "a",
        "currency": "",
    }
    write_lines(
        tmp_path / "raw/transactions/a.json",
        [malformed_lines[0], "", valid_record, "  ", malformed_lines[1]],
    )
    df = read_uploads(spark.read, str(tmp_path), "json")

    assert [
        {name: value for name, value in row.items() if value is not None}
        for row in records(df)
    ] == [
        {"bad_line": malformed_lines[0]},
        {
            "transaction_id": "a",
            "amount": "12.5",
            "currency": "",
            "is_fraud_label": "true",
        },
        {"bad_line": malformed_lines[1]},
    ]
    assert df.filter("bad_line IS NOT NULL").count() == 2


def test_csv_record_with_wrong_field_count_is_captured_in_bad_line_column(
    spark, tmp_path
):
    valid_line = 'a,u1,,1,"","Shop, ""24""", back\\slash ,US,US,0042,,,'
    write_lines(
        tmp_path / "raw/transactions/a.csv",
        [HEADER, valid_line, "", "b,u1", f"{valid_line},more"],
    )
    df = read_uploads(spark.read, str(tmp_path), "csv")

    assert collect_tuples(
        df.select(
            "transaction_id", "currency", "merchant", "merchant_category", "bad_line"
        )
    ) == [
        ("a", None, 'Shop, "24"', " back\\slash ", None),
        (None, None, None, None, "b,u1"),
        (None, None, None, None, f"{valid_line},more"),
    ]

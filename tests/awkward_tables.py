"""Small input tables that cover the edge cases the schemas allow.

All data is synthetic, including the deliberately corrupted lines. Values are drawn from short lists,
so ties, duplicates and boundary values are common. One user is a hot key with half of the rows.
"""

import csv
import io
import json
from datetime import UTC, datetime, timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from chargesift.schemas import INPUT_TABLE_SCHEMAS, TRANSACTION_FIELDS

BASE_TIMESTAMP = datetime(2026, 3, 15, tzinfo=UTC)
DAY_OFFSETS = [-9, -7, -1, 0, 0, 0, 1, 1, 3]
SECOND_OFFSETS = [
    -601,
    -600,
    -300,
    -1,
    0,
    0,
    0,
    1,
    299,
    300,
    599,
    600,
    601,
    900,
    1200,
    3599,
    3600,
    3601,
    50_000,
]
MICROSECOND_OFFSETS = [0, 0, 0, 1, 500_000, 999_999]
AMOUNTS = [
    -7.5,
    0.0,
    0.01,
    1.005,
    2.0,
    4.99,
    4.99,
    5.0,
    20.0,
    20.0,
    500.0,
    500.01,
    3000.0,
    3000.01,
    5000.0,
    5000.01,
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    " ",
    "NaN",
    "n/a",
    "$5",
    "1,5",
    " 12.5 ",
    "+3",
    ".5",
    "5.",
    "125e-2",
    "1E3",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "15/03/2026",
    "2026-02-30",
    "10:00:00",
    "2026-03-15",
    "1969-12-31T23:59:59.5",
]
LABELS = [
    "true",
    "false",
    "false",
    "false",
    " TRUE",
    "N",
    "y",
    "0",
    "unknown",
    "",
    None,
]
FIELD_VALUES = {
    "currency": ["USD", "USD", "usd", None],
    "merchant": ["Kiosk"] * 4
    + ["KIOSK", " Kiosk", "Café", "Café", "￮", "\U0001f337", "", None],
    "merchant_category": [
        "Food",
        'Screens 40", flat',
        "back\\slash\\",
        "#1",
        " padded ",
        "文具",
        "",
        None,
    ],
    "transaction_country": ["US", "US", "US", "NG", "RU", "XA", "ng", "NG ", "", None],
    "user_home_country": ["US", "US", "US", "NG", "", None],
    "card_last4": ["0042", "0042", "0042", "42", None],
    "ip_address": ["192.0.2.1", "192.0.2.2", "", None, None],
}
FOLDERS = [
    "raw/transactions",
    "raw/transactions",
    "replay/raw/transactions_2",
    "RAW/Transactions",
    "other",
]
JOB_STATES = [
    "STARTING",
    "RUNNING",
    "SUCCEEDED",
    "SUCCEEDED",
    "SUCCEEDED",
    "FAILED",
    "ERROR",
    "TIMEOUT",
    "STOPPED",
]


def write_tables(output_dir, tables):
    """Write all input tables to ``output_dir``. Tables missing from ``tables`` are written empty."""
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(output_dir, seed=0):
    rng = Random(seed)
    stored_rows = _generate_stored_transactions(rng)
    raw_rows = _generate_raw_transactions(rng, stored_rows)
    events = _generate_events(rng, raw_rows)
    tables = {
        "stored_transactions": stored_rows,
        "raw_transactions": raw_rows,
        "landed_lines": _generate_file_lines(rng),
        "arrival_events": events,
        "job_polls": _generate_polls(rng, events),
        "risk_listings": _build_country_listings(),
        "rule_sets": [
            _generate_rule_set(rng, rule_set_id) for rule_set_id in range(18)
        ],
        "fraud_reports": _generate_reports(rng),
    }
    return write_tables(output_dir, tables)


def _generate_timestamp(rng):
    return BASE_TIMESTAMP + timedelta(
        rng.choice(DAY_OFFSETS),
        rng.choice(SECOND_OFFSETS),
        rng.choice(MICROSECOND_OFFSETS),
    )


def _generate_transaction(rng):
    user_index = rng.randrange(24)
    user_id = "hot" if rng.random() < 0.5 else f"u{user_index}" if user_index else ""
    # Consecutive users share a device, which links users transitively.
    devices = (
        ["", "h1", "h2", "h3", "h4", "h5", "d1"]
        if user_id == "hot"
        else [f"d{user_index}", f"d{user_index + 1}"]
    )
    labels = [True, False, False, None] if user_id in ("hot", "u9") else [False, None]
    return {name: rng.choice(values) for name, values in FIELD_VALUES.items()} | {
        "transaction_id": (
            rng.choice(["", "T1", "t1 "])
            if rng.random() < 0.03
            else f"t{rng.randrange(500)}"
        ),
        "user_id": user_id,
        "timestamp": _generate_timestamp(rng),
        "amount": rng.choice(AMOUNTS) if rng.random() < 0.99 else 90_000.0,
        "device_id": (
            None
            if user_index in (14, 20) and user_id != "hot"
            else rng.choice([*devices, None])
        ),
        "is_fraud_label": rng.choice(labels),
    }


def _generate_stored_transactions(rng):
    rows_by_key = {}
    for _ in range(700):
        row = _generate_transaction(rng)
        row["date_partition"] = row["timestamp"].date()
        for name in ("timestamp", "date_partition"):
            if rng.random() < 0.04:
                row[name] = None
        rows_by_key[row["date_partition"], row["transaction_id"]] = row
    return list(rows_by_key.values())


def _to_raw_row(rng, row):
    timestamp = row["timestamp"] or BASE_TIMESTAMP
    naive = timestamp.replace(tzinfo=None)
    timestamp_strings = [
        naive.isoformat(),
        f" {naive} ",
        f"{naive.isoformat()}Z",
        f"{naive + timedelta(hours=5.5)}+05:30",
    ]
    return {name: row[name] for name in TRANSACTION_FIELDS} | {
        "transaction_id": row["transaction_id"] if rng.random() < 0.98 else None,
        "user_id": row["user_id"] if rng.random() < 0.98 else None,
        "timestamp": rng.choice(
            timestamp_strings if rng.random() < 0.9 else EDGE_CASE_TIMESTAMPS
        ),
        "amount": (
            str(row["amount"]) if rng.random() < 0.9 else rng.choice(EDGE_CASE_AMOUNTS)
        ),
        "is_fraud_label": rng.choice(LABELS),
    }


def _generate_raw_transactions(rng, stored_rows):
    upload_dates = [("2026", "03", day) for day in ("14", "15", "16", "18")] + [
        ("2026", "3", "15"),
        ("2026", "02", "30"),
    ]
    rows = []
    for row in [_generate_transaction(rng) for _ in range(300)] + rng.choices(
        stored_rows[:80], k=200
    ):
        year, month, day = rng.choice(upload_dates)
        batch_id = f"{year}{month}{day}_1{rng.randrange(4)}0000"
        rows.append(
            _to_raw_row(rng, row)
            | {"year": year, "month": month, "day": day, "batch_id": batch_id}
        )
    return rows + rng.choices(rows[:5], k=100)


def _generate_file_line(rng, file_format):
    row = _to_raw_row(rng, _generate_transaction(rng))
    if file_format == "json":
        retyped_row = row | {
            "amount": rng.choice(AMOUNTS),
            "card_last4": 42,
            "is_fraud_label": True,
        }
        schema_drift_row = dict(rng.sample(sorted(row.items()), 9)) | {
            "Amount": 1,
            "extra": {"tags": [1]},
            "tags": [],
        }
        valid_line = json.dumps(
            rng.choice([row, row, retyped_row, schema_drift_row]),
            ensure_ascii=rng.random() < 0.5,
        )
        corrupt_lines = [
            valid_line[: rng.randrange(1, len(valid_line))],
            "connection reset",
            "{}",
            f"  {valid_line} ",
        ]
    else:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(row.values())
        valid_line = buffer.getvalue().removesuffix("\r\n")
        corrupt_lines = [
            f"{valid_line},",
            f"{valid_line},more ",
            valid_line.rpartition(",")[0],
            " connection reset ",
            "," * 12,
        ]
    return valid_line if rng.random() < 0.8 else rng.choice([*corrupt_lines, "", " \t"])


def _generate_file_lines(rng):
    rows = []
    for file_index in range(20):
        file_format = ["json", "csv"][file_index % 2]
        key = f"{FOLDERS[file_index % 5]}/batch {file_index}.{file_format if file_index < 18 else file_format.upper()}"
        header = [",".join(TRANSACTION_FIELDS)] if file_format == "csv" else []
        lines = header + [_generate_file_line(rng, file_format) for _ in range(40)]
        rows += [
            {"object_key": key, "line_no": line_no, "line_text": line}
            for line_no, line in enumerate(lines, 1)
        ]
    return rows


def _generate_events(rng, raw_rows):
    key_template = (
        "raw/transactions/year={year}/month={month}/day={day}/batch_{batch_id}.json"
    )
    keys = sorted({key_template.format(**row) for row in raw_rows})
    rows = []
    for event_id in range(60):
        key = rng.choice(
            keys if rng.random() < 0.8 else [f"{prefix}/a.json" for prefix in FOLDERS]
        )
        bucket = {"name": "uploads"}
        object_info = {"key": key, "size": 1}
        incomplete_details = [
            None,
            {"bucket": None, "object": object_info},
            {"bucket": bucket, "object": {"key": None, "size": 1}},
        ]
        detail = (
            {"bucket": bucket, "object": object_info}
            if rng.random() < 0.85
            else rng.choice(incomplete_details)
        )
        rows += [
            {
                "event_id": event_id,
                "event_time": _generate_timestamp(rng),
                "detail": detail,
            }
        ] * rng.choice([1, 1, 3])
    return rows


def _generate_polls(rng, events):
    polls = {}
    for run_id in range(160):
        event = rng.choice(
            [*events[20:], {"event_id": -1, "event_time": BASE_TIMESTAMP}]
        )
        run = {
            "run_id": run_id,
            "event_id": event["event_id"],
            "job_name": rng.choice(["clean", "score"]),
        }
        for _ in range(rng.randint(1, 3)):
            polled_at = event["event_time"] + timedelta(
                0, rng.choice(SECOND_OFFSETS), rng.choice(MICROSECOND_OFFSETS)
            )
            polls[run_id, polled_at] = run | {
                "polled_at": polled_at,
                "run_state": rng.choice(JOB_STATES),
            }
    return [*polls.values(), *list(polls.values())[:20]]


def _generate_reports(rng):
    def generate_report(report_id):
        id_fields = {
            "report_id": report_id,
            "transaction_id": f"t{rng.choice([1, 2, *range(0, 600, 5)])}",
        }
        return id_fields | {
            "reported_at": _generate_timestamp(rng),
            "is_fraud": rng.choice([True, True, False, None]),
        }

    rows = [generate_report(report_id) for report_id in range(400)]
    return rows + rows[:30]


def _build_country_listings():
    periods = [
        ("NG", None, None),
        ("RU", -7, 0),
        ("RU", -1, 1),
        ("RU", -1, 1),
        ("XA", 1, None),
        ("", None, 0),
    ]

    def offset_to_date(offset):
        return None if offset is None else BASE_TIMESTAMP.date() + timedelta(offset)

    return [
        {
            "country": code,
            "listed_from": offset_to_date(start),
            "listed_until": offset_to_date(end),
        }
        for code, start, end in periods
    ]


def _generate_rule_set(rng, rule_set_id):
    param_grid = {
        "risky_countries": [[], ["NG", "NG"], ["RU", "XA", ""], ["XA", None]],
        "high_amount": [0.0, 500.0, 3000.0],
        "velocity_seconds": [0, 1, 600, 3600, 200_000],
        "velocity_limit": [0, 2, 5, 30],
        "merchant_rows": [0, 1, 3, 6, 5000],
        "merchant_limit": [0, 3, 20],
        "merchant_amount": [-10.0, 500.0],
        "flag_score": [0, 30, 40, 60],
    } | dict.fromkeys(
        ["geo_weight", "amount_weight", "velocity_weight", "merchant_weight"],
        [0, 10, 30, 40],
    )
    params = {name: rng.choice(values) for name, values in param_grid.items()}
    return {
        "rule_set_id": rule_set_id,
        "rule_set_name": f"Tuesday's set {rule_set_id}",
    } | params

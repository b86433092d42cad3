"""Synthetic tables with low-cardinality values, so that ties, nulls, duplicates and corrupt payloads occur together."""

import base64
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from rowtide.functions.times import epoch_millis
from rowtide.model import (
    AMOUNT,
    CLAIMS,
    DATE,
    FEED,
    MEMBERS,
    PROVIDERS,
    TIMESTAMP,
    Field,
    TableSpec,
)

KEYS = {
    "claim_id": [
        *(f"C{index}" for index in range(60)),
        "c1",
        "C1 ",
        "",
        "[C]",
        "Ç😀",
        "Ç￮",
    ],
    "member_id": [*(f"M{index}" for index in range(25)), "m1", ""],
    "provider_npi": [*(f"P{index}" for index in range(10)), 'P"\\'],
}
TEXTS = {
    "claim_status": [
        "APPROVED",
        "APPROVED",
        "APPROVED",
        "DENIED",
        "DENIED",
        "PENDING",
        "APPEALED",
        "denied",
    ],
    "claim_type": ["inpatient", "inpatient", "medical", ""],
    "first_name": ["Ann", " ann ", "Bo", "ÄB", "äb", " "],
}
VALUES = {
    DATE: [date(2024, 2, 29) + timedelta(days) for days in (0, 1, 2, 32)]
    + [date(2000, 2, 29), date(2023, 2, 28)],
    AMOUNT: [
        Decimal(text)
        for text in (
            "0.00",
            "10.50",
            "10.50",
            "-0.50",
            "1.28",
            "800.00",
            "9999999999999.99",
        )
    ],
}
# Reporting period boundaries, plus an hour that falls in New York's daylight saving time gap.
TIMESTAMPS = [
    datetime(2024, 10, 1),
    datetime(2024, 11, 1),
    datetime(2025, 1, 1),
    datetime(2024, 3, 10, 2),
]
TIME_OFFSETS = [
    timedelta(0),
    timedelta(0),
    timedelta(milliseconds=-1),
    timedelta(minutes=5),
    timedelta(minutes=30),
]
EDGE_CASE_VALUES = [
    "",
    "n/a",
    "12,50",
    " 1",
    "7.125",
    "2024-02-30",
    "2024-3-1",
    19732,
    10**17,
    0.495,
    True,
    [1],
    {"a": "}"},
]
EDGE_CASE_MESSAGES = [
    None,
    b"",
    b"null",
    b" null\n",
    b" ",
    b"17",
    b'"text"',
    b"[]",
    b"{}",
    b"\xff",
]


class _DataGenerator(random.Random):
    def or_null(self, value, null_rate: float = 0.1):
        return None if self.random() < null_rate else value

    def key(self, name: str) -> str:
        return KEYS[name][1] if self.random() < 1 / 3 else self.choice(KEYS[name])

    def moment(self) -> datetime:
        return (
            self.choice(TIMESTAMPS)
            + self.choice(TIME_OFFSETS)
            + self.choice(TIME_OFFSETS)
        )

    def value(self, field: Field):
        if field.name in KEYS:
            return self.key(field.name)
        if field.type == TIMESTAMP:
            return self.moment() + timedelta(microseconds=self.randrange(2))
        return self.choice(
            VALUES.get(field.type) or TEXTS.get(field.name, ["A", "B", "{x}"])
        )

    def row(self, spec: TableSpec, key: str) -> dict:
        values = {
            field.name: self.or_null(self.value(field), 0 if field.required else 0.1)
            for field in spec.fields
        }
        return values | {spec.key: key}

    def payload(self, spec: TableSpec, key: str, encode) -> dict:
        """Generate one of three row versions, so that versions repeat. Some payloads are corrupted or key-only."""
        row = _DataGenerator(f"{key}/{self.randrange(3)}").row(spec, key)
        fields = {name: encode(value) for name, value in row.items()}
        fields["replaces_claim_id"] = self.or_null(self.choice(KEYS["claim_id"]), 0.3)
        fields["copay_amount"] = self.choice(EDGE_CASE_VALUES)
        if self.random() < 0.3:
            fields[self.choice(list(row))] = self.or_null(self.choice(EDGE_CASE_VALUES))
        if self.random() < 0.3:
            del fields[self.choice(list(row))]
        return {spec.key: key} if self.random() < 0.05 else fields

    def text(self, fields: dict) -> str:
        text = json.dumps(
            fields,
            ensure_ascii=self.random() < 0.5,
            indent=self.choice([None, None, 1]),
        )
        corrupted = [text[:-3], text + "}", text + text, f"[{text}]"]
        return self.choices([text, f" {text} ", *corrupted], [90, 4, 2, 1, 1, 1])[0]

    def spec(self) -> TableSpec:
        return self.choices([CLAIMS, MEMBERS, PROVIDERS], [4, 1, 1])[0]

    def op_name(self) -> str | None:
        return self.or_null(
            self.choice(["INSERT", "UPDATE", "UPDATE", "DELETE", "SNAPSHOT"])
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = [
            *rows,
            *self.sample(rows, len(rows) // 5),
            *[rows[7]] * (len(rows) // 3),
        ]
        return self.sample(rows, len(rows))


def _encode_plain(value):
    if isinstance(value, datetime):
        return value.isoformat(timespec="microseconds")
    if isinstance(value, date):
        return value.isoformat()
    return float(value) if isinstance(value, Decimal) else value


def _encode_wire(value):
    if isinstance(value, datetime):
        return (value - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    if isinstance(value, date):
        return (value - date(1970, 1, 1)).days
    if isinstance(value, Decimal):
        cents = int(value * 100)
        return base64.b64encode(
            cents.to_bytes(cents.bit_length() // 8 + 1, signed=True)
        ).decode()
    return value


def _generate_record(rng: _DataGenerator, index: int) -> dict:
    spec, source_ts = rng.spec(), rng.moment()
    key = rng.key(spec.key)
    fields = rng.payload(spec, key, _encode_plain) | {
        "__op": rng.or_null(rng.choice("ccuuudrD")),
        "__deleted": rng.choice(["true", "false"]),
        "__source_ts_ms": rng.choices(
            [epoch_millis(source_ts), None, "17", 1.5], [17, 1, 1, 1]
        )[0],
    }
    wrapped = [
        json.dumps(json.dumps(fields)),
        json.dumps({"schema": None, "payload": fields}),
    ]
    value = rng.choices([rng.text(fields), *wrapped], [40, 1, 1])[0].encode()
    return {
        "msg_key": rng.or_null(json.dumps({spec.key: key}).encode()),
        "msg_value": rng.choice(EDGE_CASE_MESSAGES) if rng.random() < 0.1 else value,
        "topic": rng.choices([FEED.topic(spec), "cdc.archive.claims", ""], [40, 1, 1])[
            0
        ],
        "partition_no": index % 2,
        "offset_no": index // 2 - 40,
        "broker_ts": source_ts
        + timedelta(
            microseconds=rng.choice([-1, 999_999, 1_000_000, 60_000_000, 60_000_001])
        ),
    }


def _generate_envelope(rng: _DataGenerator, log_pos: int) -> dict:
    spec = rng.spec()
    key = rng.key(spec.key)
    source_info = {
        "schema_name": rng.choices(["public", "archive", None], [20, 1, 1])[0],
        "table_name": spec.name,
        "ts_ms": rng.or_null(
            epoch_millis(datetime(2025, 2, 10) + rng.choice(TIME_OFFSETS))
        ),
    }
    return {
        "log_pos": log_pos,
        "op": rng.or_null(rng.choice("cuuuddrm"), 0.03),
        "before_row": rng.or_null(rng.text(rng.payload(spec, key, _encode_wire))),
        "after_row": rng.or_null(rng.text(rng.payload(spec, key, _encode_wire))),
        "source_info": rng.or_null(source_info, 0.03),
        "tx_id": rng.or_null(rng.randrange(30)),
    }


def _generate_staging_row(rng: _DataGenerator, spec: TableSpec) -> dict:
    key = rng.key(spec.key)
    return {
        "id": key if rng.random() < 0.9 else rng.key(spec.key),
        "data": rng.or_null(rng.text(rng.payload(spec, key, _encode_plain))),
        "cdc_op": rng.op_name(),
        "captured_at": rng.or_null(rng.choice(TIMESTAMPS)),
        "updated_at": rng.or_null(rng.choice(TIMESTAMPS[:2])),
    }


def _generate_insert(rng: _DataGenerator, insert_no: int) -> dict:
    spec = rng.spec()
    key = rng.choice(
        [
            rng.key(spec.key),
            f"N{rng.randrange(20)}",
            "😀" * rng.choice([20, 21, 50, 51]),
        ]
    )
    return {
        "insert_no": insert_no,
        "table_name": rng.choices([spec.name, "Claims", None], [20, 1, 1])[0],
        "row_json": rng.or_null(rng.text(rng.payload(spec, key, _encode_plain)), 0.03),
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table. Each key column has one hot key that gets a third of the references."""
    rng = _DataGenerator(seed)
    tables = {}
    for spec in FEED.tables:
        tables[spec.name] = [
            rng.row(spec, key) for key in KEYS[spec.key] if rng.random() < 0.9
        ]
        tables[f"staging_{spec.name}"] = rng.with_copies(
            [_generate_staging_row(rng, spec) for _ in KEYS[spec.key] * 3]
        )
    exported = {row["claim_id"]: row for row in tables["claims"][::2]}
    tables["conformed_claims"] = [
        exported.get(key, rng.row(CLAIMS, key))
        | {"cdc_op": rng.op_name(), "_deleted": rng.or_null(rng.random() < 0.2)}
        | {
            "source_ts": rng.or_null(rng.moment()),
            "ingested_at": rng.or_null(rng.moment()),
        }
        for key in rng.sample(KEYS["claim_id"], 55)
    ]
    tables["claims"] += [
        rng.choice(tables["claims"][:5])
        | {"claim_id": f"D{index}", "created_at": rng.or_null(rng.moment())}
        for index in range(25)
    ]
    tables["topic_records"] = rng.with_copies(
        [_generate_record(rng, index) for index in rng.sample(range(1200), 700)]
    )
    tables["change_envelopes"] = rng.with_copies(
        [_generate_envelope(rng, pos) for pos in rng.sample(range(600), 400)]
    )
    tables["source_inserts"] = [
        _generate_insert(rng, insert_no) for insert_no in rng.sample(range(200), 200)
    ]
    tables["claim_updates"] = [
        rng.row(CLAIMS, rng.or_null(rng.key("claim_id"))) | {"request_no": request_no}
        for request_no in rng.sample(range(90), 90)
    ]
    return tables

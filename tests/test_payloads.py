"""Tests for parsing and editing JSON payloads. Malformed inputs are intentional."""

import base64
import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.functions.decoding import plain, wire
from rowtide.functions.payloads import select_fields, set_fields
from rowtide.model import AMOUNT, DATE, INTEGER, STRING, TIMESTAMP, WHOLE_AMOUNT, Field
from rowtide.operators.payloads import with_fields, with_parsed
from tests.builders import configured, create_df, collect_sorted

DECODING_CASES = {
    (plain, STRING): {
        **{f'"{text}"': text for text in ("a ", "", "[1]", "250.00")},
        **{
            text: text
            for text in (
                "17",
                "true",
                "250.00",
                "1.10",
                "12345678.9",
                "1e2",
                "-0",
                "1E999",
            )
        },
        **dict.fromkeys(["[1]", '{"a":1}']),
        r'2.50, "other": {"v": 7.0, "note": "say \"1.0\""}': "2.50",
    },
    (plain, INTEGER): {
        "-5": -5,
        '"5"': None,
        "5.0": None,
        "1e3": None,
        "9223372036854775808": None,
    },
    (plain, DATE): {
        '"2024-02-29"': date(2024, 2, 29),
        '"0224-01-10"': date(224, 1, 10),
        **dict.fromkeys(
            [
                '"2023-02-29"',
                '"2024-1-5"',
                '"2024-01-10T00"',
                r'"2024-01-10\n"',
                '"0000-01-01"',
                "19732",
            ]
        ),
    },
    (plain, TIMESTAMP): {
        '"2024-03-10T02:30:00.000001"': datetime(2024, 3, 10, 2, 30, 0, 1),
        **dict.fromkeys(
            [
                '"2024-03-10"',
                '"2024-03-10T25:00:00.000000"',
                '"2024-03-10T02:30:00.000001Z"',
                '""',
            ]
        ),
    },
    (plain, AMOUNT): {
        "88.725": Decimal("88.73"),
        '"-0.005"': Decimal("-0.01"),
        "10.004999999999999999999": Decimal("10.00"),
        "1.5e2": Decimal("150.00"),
        "1234567890123456.78e0": Decimal("1234567890123456.78"),
        "9999999999999999.99": Decimal("9999999999999999.99"),
        **dict.fromkeys(
            [
                "9999999999999999.995",
                "1e400",
                '"136,50"',
                '" 1"',
                '"+1"',
                '""',
                "true",
                "[1]",
            ]
        ),
    },
    (plain, WHOLE_AMOUNT): {
        "10.50": 11,
        "10.495": 10,
        "-0.5": -1,
        "100000000000000000": 10**17,
    },
    (plain, "array<string>"): {
        '["x2"]': ["x2"],
        "[]": [],
        **dict.fromkeys(['"x2"', '["x2", 1]', '["x2", null]']),
    },
    (wire, DATE): {
        "19732": date(2024, 1, 10),
        "-1": date(1969, 12, 31),
        '"19732"': None,
        "99999999999": None,
    },
    (wire, TIMESTAMP): {
        "1704844800123456": datetime(2024, 1, 10, 0, 0, 0, 123456),
        "9223372036854775807": None,
    },
    (wire, AMOUNT): {
        '"AdTA"': Decimal("1200.00"),
        '"/2o="': Decimal("-1.50"),
        '"AIA="': Decimal("1.28"),
        '"DeC2s6dj//8="': Decimal("9999999999999999.99"),
        '"1200"': Decimal("-26590.20"),
        '"AAAAAAAAAAAAAAAB"': Decimal("0.01"),
        **dict.fromkeys(
            ["1200", '"DeC2s6dkAAA="', '"AQAAAAAAAAAB"', '"AIA"', '"n/a!"', '""']
        ),
    },
}


def decoded(spark, json_values, data_type, decoder=plain):
    df = create_df(
        spark,
        "n int, data string",
        [(n, f'{{"v": {text}}}') for n, text in enumerate(json_values)],
    )
    return [
        value
        for _, value in collect_sorted(
            with_fields(df, "data", [Field("v", data_type)], decoder), "n", "v"
        )
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("form", "data_type"), DECODING_CASES)
def test_decoding(spark, form, data_type, ansi):
    cases = DECODING_CASES[form, data_type] | {"null": None}
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(zip(cases, decoded(spark, cases, data_type, form))) == cases


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(-(10**18) + 1, 10**18 - 1), min_size=50, max_size=100))
def test_wire_amounts_round_trip_exactly(spark, cent_amounts):
    encoded = [
        base64.b64encode(cents.to_bytes(cents.bit_length() // 8 + 1, signed=True))
        for cents in cent_amounts
    ]
    json_values = [f'"{value.decode()}"' for value in encoded]
    assert decoded(spark, json_values, AMOUNT, wire) == [
        Decimal(cents) / 100 for cents in cent_amounts
    ]


def test_parses_only_a_single_well_formed_json_object(spark):
    valid = [
        '{"v":1}',
        ' {"v":1}\n',
        '{"w":{"v":2},"v":1}',
        '{"w":"}","V":2,"\\u0076":1}',
    ]
    invalid = [
        '{"v":1',
        '{"v":1}}',
        '{"v":1} x',
        '{"v":1}{"v":2}',
        '{"v":1},2',
        '{"v":1}]',
        "{'v':1}",
        '[{"v":1}]',
    ]
    invalid += ['{"v":1,}', '{"v":1,"w":NaN}', '{"v":1,"w":"\t"}', "null", "", None]
    parsed_df = with_parsed(
        create_df(spark, "n int, data string", enumerate(valid + invalid)),
        "data",
        [Field("v")],
    )
    actual = [
        row[1:]
        for row in collect_sorted(parsed_df, "n", "parsed IS NOT NULL", "parsed.v")
    ]
    assert actual == [(True, "1")] * len(valid) + [(False, None)] * len(invalid)


FIELD_NAMES = st.sampled_from(["__op", "__OP", "a", 'x"__op', "é", "}", "tag", "__op#"])
JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-(2**62), 2**62)
    | st.text(alphabet='"\\{},: _opé😀#1', max_size=8)
)
JSON_VALUES = st.recursive(
    JSON_SCALARS | st.just('"__op":"c",'),
    lambda inner: st.lists(inner) | st.dictionaries(FIELD_NAMES, inner),
)
JSON_SERIALIZERS = [
    lambda fields: json.dumps(fields, separators=(",", ":"), ensure_ascii=False),
    lambda fields: f" {json.dumps(fields, indent=1)}\n",
    lambda fields: json.dumps(fields).replace("_", "\\u005f"),
]


def without_repeats(pairs):
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


@pytest.mark.parametrize("second_name", ["tag", "é"])
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.dictionaries(FIELD_NAMES, JSON_SCALARS | JSON_VALUES, max_size=4),
        min_size=15,
        max_size=30,
    )
)
def test_set_fields_replaces_top_level_fields_and_preserves_others(
    spark, second_name, objects
):
    payloads = [
        serialize(fields)
        for fields in [{}, {"__op": "c"}, *objects]
        for serialize in JSON_SERIALIZERS
    ]
    edit_expr = set_fields("data", {"__op": "'DELETE'", second_name: "string(NULL)"})
    edited = collect_sorted(
        create_df(spark, "n int, data string", enumerate(payloads)),
        "n",
        f"{edit_expr} AS edited",
    )
    assert [
        json.loads(payload, object_pairs_hook=without_repeats) for _, payload in edited
    ] == [
        json.loads(payload) | {"__op": "DELETE", second_name: None}
        for payload in payloads
    ]


def test_set_fields_preserves_flat_object_formatting(spark):
    df = create_df(spark, "data string", [('{"paid":1.50,"__op":"c", "big":1e400}',)])
    assert collect_sorted(df, set_fields("data", {"__op": "'INSERT'"})) == [
        ('{"paid":1.50, "big":1e400,"__op":"INSERT"}',)
    ]


def test_editing_nested_object_preserves_numeric_literals(spark):
    nested = r'"more":{"list":[250.00,-0,1234567890123456.78e0,1e400],"texts":["#1","1#","#","","#\"2.0"]}'
    df = create_df(spark, "data string", [(f'{{"id":1.10,"__op":"c",{nested}}}',)])
    assert collect_sorted(df, set_fields("data", {"__op": "'INSERT'"})) == [
        (f'{{"id":1.10,{nested},"__op":"INSERT"}}',)
    ]
    assert collect_sorted(df, select_fields("data", ["id", "absent"])) == [
        ('{"id":1.10}',)
    ]

"""Tests for decoding raw messages. All payloads are synthetic, and many are invalid on purpose."""

import json
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot import schemas
from earshot.operators import decode
from tests.builders import at, make_df
from tests.compare import assert_rows_equal, collect_sorted_rows

EPOCH = datetime(1970, 1, 1)
VALID_FIELDS = {
    "rssi": "-70",
    "adv_addr": '"b"',
    "adv_constructor": '"acme"',
    "sniffer_addr": '"s"',
    "datetime": "1.5",
}


def text(**overrides: str | None) -> str:
    """Build a payload, overriding fields with raw JSON text. An override of None omits the field."""
    fields = {**VALID_FIELDS, **overrides}
    return (
        "{" + ", ".join(f'"{key}": {raw}' for key, raw in fields.items() if raw) + "}"
    )


def decoded(rssi=-70, maker="acme", millis=1500) -> tuple:
    return rssi, "b", maker, "s", EPOCH + timedelta(milliseconds=millis)


# Each case is (payload, expected lenient decoding result, fields that fail strict validation).
CASES = {
    "plain": (text(), decoded(), []),
    "white space": (f" \n{text()}\r\n", decoded(), []),
    "extra key": (text(channel="37"), decoded(), []),
    "nested namesake": (text(previous='{"rssi": -1}'), decoded(), []),
    "extra keys named like internals": (text(_error='"x"', _end='"y"'), decoded(), []),
    "long and nested": (text(frame=json.dumps([['\\"é' * 20_000]])), decoded(), []),
    "deeply nested": (text(frame="[" * 900 + "]" * 900), decoded(), []),
    "endlessly nested": (text(frame="[" * 40_000), "malformed_json", []),
    "escaped key": (text().replace("rssi", "\\u0072ssi"), decoded(), []),
    "last duplicate wins": (text()[:-1] + ', "rssi": -40}', decoded(rssi=-40), []),
    "last duplicate is null": (
        text()[:-1] + ', "rssi": null}',
        decoded(rssi=0),
        ["rssi"],
    ),
    "first duplicate is junk": (
        text(rssi='"x"')[:-1] + ', "rssi": -4}',
        decoded(rssi=-4),
        [],
    ),
    "quoted number": (text(rssi='"-70"'), decoded(), []),
    "fraction": (text(rssi="-70.9"), decoded(), []),
    "quoted exponent": (text(rssi='"-7.09e1"'), decoded(), []),
    "padded number": (text(rssi='" -70 "'), decoded(), ["rssi"]),
    "huge number": (text(rssi="1e400"), decoded(rssi=2**31 - 1), []),
    "true": (text(rssi="true"), decoded(rssi=1), ["rssi"]),
    "the word true": (text(rssi='"true"'), decoded(rssi=0), ["rssi"]),
    "the word NaN": (text(rssi='"NaN"'), decoded(rssi=0), ["rssi"]),
    "the word Infinity": (text(datetime='"Infinity"'), decoded(millis=0), ["datetime"]),
    "number with unit": (text(rssi='"-70d"'), decoded(rssi=0), ["rssi"]),
    "array for a number": (text(rssi="[-70]"), decoded(rssi=0), ["rssi"]),
    "null text": (
        text(adv_constructor="null"),
        decoded(maker="null"),
        ["adv_constructor"],
    ),
    "the word null": (text(adv_constructor='"null"'), decoded(maker="null"), []),
    "integer text": (text(adv_constructor="52053"), decoded(maker="52053"), []),
    "boolean text": (text(adv_constructor="false"), decoded(maker="false"), []),
    "object text": (text(adv_constructor='{"a": 1}'), decoded(maker=""), []),
    "object with duplicates": (
        text(adv_constructor='{"a": 1, "a": 2}'),
        decoded(maker=""),
        [],
    ),
    "text like an object": (text(adv_constructor='"{}"'), decoded(maker="{}"), []),
    "escapes": (
        text(adv_constructor='"\\ud83d\\udce1\\t\\""'),
        decoded(maker='📡\t"'),
        [],
    ),
    "time is cut": (text(datetime="9.9996"), decoded(millis=9999), []),
    "time is a double": (text(datetime="1.001"), decoded(millis=1000), []),
    "time is cut toward zero": (text(datetime="-2.2505"), decoded(millis=-2250), []),
    "first instant": (
        text(datetime="-62135596800"),
        decoded(millis=-62135596800000),
        [],
    ),
    "last second": (text(datetime="253402300799"), decoded(millis=253402300799000), []),
    "ISO time": (
        text(datetime='"2025-03-07T01:53:01Z"'),
        decoded(millis=0),
        ["datetime"],
    ),
    "two nulls": (
        text(rssi="null", datetime="null"),
        decoded(0, millis=0),
        ["datetime", "rssi"],
    ),
    "year 10000": (text(datetime="253402300800"), "bad_timestamp", ["datetime"]),
    "year 0": (text(datetime="-62135596801"), "bad_timestamp", ["datetime"]),
    "huge time": (text(datetime="4e250"), "bad_timestamp", ["datetime"]),
    "absent key": (text(adv_constructor=None), "missing_key", ["adv_constructor"]),
    "upper-case key": (text(rssi=None, RSSI="-70"), "missing_key", ["rssi"]),
    "empty object": ("{}", "missing_key", sorted(VALID_FIELDS)),
    "no payload": (None, "malformed_json", []),
    "empty": ("", "malformed_json", []),
    "JSON null": ("null", "malformed_json", []),
    "cut off": (text()[:-1], "malformed_json", []),
    "single quotes": (text().replace('"', "'"), "malformed_json", []),
    "bare NaN": (text(extra="NaN"), "malformed_json", []),
    "in an array": (f"[{text()}]", "malformed_json", []),
    "trailing text": (text() + " x", "malformed_json", []),
    "trailing bracket": (text() + "]", "malformed_json", []),
    "two objects": (f"{text()},{text()}", "malformed_json", []),
}


def make_messages_df(spark, payloads):
    return make_df(
        spark,
        [(i, at(0), payload) for i, payload in enumerate(payloads)],
        schemas.MESSAGE_SCHEMA,
    )


def outcomes(spark, payloads) -> list:
    rows = collect_sorted_rows(
        decode.decode_messages(make_messages_df(spark, payloads))
    )
    return [row[-1] or row[3:-1] for row in rows]


@pytest.fixture(scope="module")
def results(spark) -> dict:
    payloads = [case[0] for case in CASES.values()]
    validation_rows = collect_sorted_rows(
        decode.validate_messages(make_messages_df(spark, payloads))
    )
    return dict(
        zip(
            CASES,
            zip(outcomes(spark, payloads), validation_rows, strict=True),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_decodes_and_validates_payload(results, case):
    _, expected, expected_bad_fields = CASES[case]
    outcome, (*_, status, bad_fields) = results[case]
    assert outcome == expected
    assert list(bad_fields) == expected_bad_fields
    assert status == (
        expected if isinstance(expected, str) else "bad_value" if bad_fields else "ok"
    )


_JSON_STRATEGY = st.recursive(
    st.none() | st.booleans() | st.integers(-999, 999) | st.text('ab{}[]",\\é\n'),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.just("rssi"), children),
    max_leaves=3,
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.fixed_dictionaries(dict.fromkeys(VALID_FIELDS, _JSON_STRATEGY)),
        min_size=15,
        max_size=25,
    )
)
def test_arbitrary_json_values_are_coerced_as_documented(spark, records):
    def coerce_to_int(value) -> int:
        return int(value) if isinstance(value, int) else 0

    def coerce_to_string(value) -> str:
        if isinstance(value, (list, dict)):
            return ""
        return value if isinstance(value, str) else json.dumps(value)

    assert outcomes(spark, map(json.dumps, records)) == [
        (
            coerce_to_int(record["rssi"]),
            *(
                coerce_to_string(record[key])
                for key in ("adv_addr", "adv_constructor", "sniffer_addr")
            ),
            EPOCH + timedelta(seconds=coerce_to_int(record["datetime"])),
        )
        for record in records
    ]


def test_malformed_json_detection_matches_strict_parser_on_single_char_mutations(spark):
    nested_payload = text(extra='[1, {"a": null}]')
    mutated_payloads = [
        base[:index] + char + base[index + n_deleted :]
        for base in (text(), nested_payload)
        for index in range(len(base) + 1)
        for char in ["", *'{}[]",:\\ 0.\n']
        for n_deleted in (0, 1)
    ]

    def is_json_object(payload: str) -> bool:
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    payload_outcomes = zip(
        mutated_payloads, outcomes(spark, mutated_payloads), strict=True
    )
    assert [
        payload
        for payload, outcome in payload_outcomes
        if (outcome != "malformed_json") != is_json_object(payload)
    ] == []


@pytest.mark.parametrize("strict", [False, True])
def test_accepted_and_rejected_split_the_input(spark, strict):
    decoded_df = decode.decode_messages(
        make_messages_df(spark, [case[0] for case in CASES.values()]), strict
    )
    accepted_df, rejected_df = (
        filter_fn(decoded_df).select("message_id")
        for filter_fn in (decode.accepted, decode.rejected)
    )
    assert_rows_equal(
        accepted_df.union(rejected_df),
        [(message_id,) for message_id in range(len(CASES))],
    )

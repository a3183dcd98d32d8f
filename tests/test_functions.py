"""Tests for column expressions on hand-picked values. The malformed strings are synthetic."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pollhouse.functions import documents, numbers, text, times
from tests.support import make_df

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(10**6), 10**6)
    | st.text("ab'\"\\\n\té😀uD83 ", max_size=8),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text("zya😀", max_size=2), inner, max_size=3),
    max_leaves=6,
)


@pytest.fixture(scope="module")
def check(spark):
    def assert_cases(func, sql_type, cases):
        result_df = make_df(
            spark, f"value {sql_type}", [(value,) for value in cases]
        ).select("value", func("value"))
        assert dict(result_df.collect()) == cases

    return assert_cases


def test_repo_names_split_on_slashes(check):
    check(
        text.repo_owner,
        "string",
        {"a/b": "a", "solo": "solo", "a/b/c": "a", "/x": "", "": "", None: None},
    )
    check(
        text.repo_short_name,
        "string",
        {"a/b": "b", "solo": "", "a/b/c": "b", "/x": "x", "": "", None: None},
    )


def test_link_domain_is_extracted_without_url_parsing(check):
    cases = {
        None: "self",
        "": "self",
        "https://www.a.example/x": "www.a.example",
        "https://a.example:80?x=1": "a.example:80?x=1",
        "HTTP://a.example": "HTTP:",
        "http://https://a.example/": "a.example",
        "/x": "",
    }
    check(text.link_domain, "string", cases)


def test_extract_repo_name_matches_only_repo_urls(check):
    base_url = "https://code.example/"
    paths = {"a/b": "a/b", "a/b/c?d": "a/b", "a/b#c": "a/b", "a?b/c": None, "/b": None}
    cases = {base_url + path: name for path, name in paths.items()}
    check(
        lambda url: text.extract_repo_name(url, base_url),
        "string",
        cases | {"https://codeXexample/a/b": None, None: None},
    )


def test_strip_white_space_matches_python_strip(check):
    padded = [
        f"{chr(code)}a b{chr(code)}"
        for code in [*range(1, 0x100), *range(0x1600, 0x3100), 0xFEFF]
    ]
    check(
        text.strip_white_space,
        "string",
        {value: value.strip() for value in [*padded, "a" + " " * 200_000 + "b\n"]},
    )


def test_words_returns_distinct_unicode_tokens(check):
    check(
        text.words,
        "string",
        {"The café, THE Кэш 42 v2": ["the", "café", "кэш", "v2"], "": []},
    )


def test_parse_iso_time_normalizes_to_utc(check):
    valid = {
        "2024-01-15T10:00:00Z": datetime(2024, 1, 15, 10),
        "2024-01-15T10:00:00+02:00": datetime(2024, 1, 15, 8),
        "2024-01-15T23:00:00-0330": datetime(2024, 1, 16, 2, 30),
        "2024-01-15T10:00:00-00:30": datetime(2024, 1, 15, 10, 30),
        "2024-01-15T10:00+02": datetime(2024, 1, 15, 8),
        "2024-01-15T10": datetime(2024, 1, 15, 10),
        "2024-01-15 10:00:00,1234567": datetime(2024, 1, 15, 10, 0, 0, 123456),
        "2024-01-15": datetime(2024, 1, 15),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    invalid = [
        None,
        "",
        "junk",
        "now",
        "2024",
        "2024-1-5",
        "2024-02-30",
        "2024-01-15T24:00:00Z",
        "0000-01-01",
    ]
    invalid += [
        "2024-01-15T10:00:60Z",
        "2024-01-15Z",
        " 2024-01-15",
        "2024-01-15\n",
        "2024-01-15T10:00:00+25:00",
    ]
    check(times.parse_iso_time, "string", valid | dict.fromkeys(invalid))


def test_out_of_range_epoch_seconds_are_null(check):
    cases = {
        1705312800: datetime(2024, 1, 15, 10),
        -1: datetime(1969, 12, 31, 23, 59, 59),
    }
    cases[253402300799] = datetime(9999, 12, 31, 23, 59, 59)
    check(
        times.from_epoch_seconds,
        "bigint",
        cases | dict.fromkeys([None, 0, 253402300800, 2**63 - 1, -(2**63)]),
    )


def test_timestamp_truncation_and_difference_ignore_session_time_zone(check):
    new_york_dst_gap = datetime(2025, 3, 9, 2, 30)
    pre_epoch = datetime(1969, 12, 31, 23, 59)
    cases = {
        new_york_dst_gap: datetime(2025, 3, 9, 2),
        pre_epoch: datetime(1969, 12, 31, 23),
        None: None,
    }
    check(times.hour_start, "timestamp_ntz", cases)
    start = times.time_literal(
        datetime(2025, 3, 9, 3, tzinfo=timezone(timedelta(hours=2)))
    )
    check(
        lambda end: times.seconds_between(start, end),
        "timestamp_ntz",
        {new_york_dst_gap: 5400.0, None: None},
    )


def test_whole_number_truncates_toward_zero(check):
    valid = {
        "12": 12,
        " 12 ": 12,
        "12.7": 12,
        "-3.9": -3,
        "+4.": 4,
        ".5": 0,
        "1.2345E3": 1234,
    }
    valid |= {
        "2147483647.9": 2**31 - 1,
        "-2147483648.9": -(2**31),
        "0.99999999999999999999": 0,
    }
    invalid = [
        None,
        "",
        ".",
        "n/a",
        "NaN",
        "Infinity",
        "12d",
        "0x10",
        "1,000",
        "2147483648",
        "1e99",
    ]
    check(numbers.whole_number, "string", valid | dict.fromkeys(invalid))


def test_percent_rounds_half_away_from_zero(check):
    check(
        lambda numerator: numbers.percent(numerator, F.lit(80)),
        "int",
        {23: 28.8, -23: -28.8, 1: 1.3, None: None},
    )
    check(
        lambda denominator: numbers.percent(F.lit(1), denominator),
        "int",
        {0: None, 3: 33.3},
    )


def test_tier_lower_bounds_are_inclusive(check):
    cases = {500: "high", 499: "middle", 100: "middle", 99: "low", None: "low"}
    check(
        lambda score: numbers.tier(score, [(500, "high"), (100, "middle")], "low"),
        "int",
        cases,
    )


def test_strict_json_parsing_returns_null_for_malformed_input(check):
    malformed = [
        None,
        "",
        "[1, 2",
        "[1] x",
        "[1]]",
        "[1]}",
        "[1],[2]",
        "[1,]",
        "['1']",
        "[NaN]",
    ]
    malformed += ["null", '{"a": 1}', "1"]
    cases = {" [1, 2]\n": [1, 2], "[]": []} | dict.fromkeys(malformed)
    check(
        lambda body: documents.parse_json_strictly(body, "array<int>"), "string", cases
    )


def test_literal_payload_size_matches_python_repr_length(check):
    empty = dict.fromkeys([None, "", "null", "false", "0", '""', "[]", "{ }"], 2)
    malformed = dict.fromkeys(["{", "NaN", "{'a': 1}", " "])
    cases = {
        '{"commits":[]}': 15,
        '{"a": null, "b": true}': 22,
        '["it\'s"]': 8,
        '["é\\n"]': 7,
    }
    check(documents.literal_payload_size, "string", cases | empty | malformed)
    check(
        documents.payload_size,
        "string",
        {'{"commits":[]}': 14, '["😀"]': 5, "": 2, None: 2},
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(payloads=st.lists(JSON_VALUES, min_size=20, max_size=30))
def test_nested_json_is_serialized_compact_and_unescaped(check, payloads):
    def parse_first_element(body):
        return documents.unescape_surrogates(
            documents.parse_json_strictly(body, "array<string>")[0]
        )

    encode_compact = json.JSONEncoder(ensure_ascii=False, separators=(",", ":")).encode
    cases = {
        json.dumps([[value]], indent=1): encode_compact([value]) for value in payloads
    }
    check(parse_first_element, "string", cases)

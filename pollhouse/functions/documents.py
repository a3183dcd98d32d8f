"""Column expressions for strict JSON parsing and payload size calculation."""

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from pollhouse.functions import ColumnOrName

# A missing payload counts as an empty JSON object.
EMPTY_PAYLOAD_SIZE = len("{}")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Unicode noncharacters, which are reserved for internal application use.
_NUMBER_MARKER = "\ufdd0\ufdd1"


def parse_json_strictly(text: ColumnOrName, sql_type: str) -> Column:
    """Parse JSON as ``sql_type``, returning null unless the entire string is well-formed and matches the schema.

    ``from_json`` alone ignores trailing content and accepts an object as a single-element array. Wrapping the
    input in an envelope object with a trailing sentinel rejects both cases. The sentinel is a hash of the input,
    so the input cannot spoof it, and envelopes with extra keys are rejected.
    """
    sentinel = F.xxhash64(text)
    envelope = F.concat(
        F.lit('{"value":'), text, F.lit(',"mark":'), sentinel.cast("string"), F.lit("}")
    )
    parsed = F.from_json(
        envelope, f"value {sql_type}, mark bigint, fault string", _STRICT_JSON_OPTIONS
    )
    # Bind the parsed value to a lambda variable via a single-element array so it is only parsed once.
    valid_results = F.filter(
        F.array(parsed),
        lambda result: (result["mark"] == sentinel) & F.isnull(result["fault"]),
    )
    return F.when(
        F.array_size(F.json_object_keys(envelope)) == 2,
        F.get(valid_results, 0)["value"],
    )


def json_skeleton(json_text: ColumnOrName) -> Column:
    """Blank out strings and convert objects to arrays in well-formed JSON, leaving numbers in place."""
    return F.translate(
        F.regexp_replace(json_text, _JSON_STRING_PATTERN, '""'), "{}:", "[],"
    )


def has_round_trip_unsafe_numbers(json_text: ColumnOrName) -> Column:
    """Check whether the JSON may contain a number that Spark would reformat when reserializing nested JSON."""
    unsafe_number_pattern = (
        r"-0(?![.\d])|-?(?:[\d.]++[eE]|\d{8,}+\.|0\.000|\d++\.(?:\d{9}|\d+0\s*[,\]}]))"
    )
    return F.regexp_like(
        json_text, F.lit(rf"[:,\[]\s*+(?=[-\d])(?:{unsafe_number_pattern})")
    )


def quote_numbers(json_text: ColumnOrName) -> Column:
    """Convert numbers in well-formed JSON to marker-prefixed strings so parsing preserves their formatting."""
    next_number_pattern = rf'\G((?:[^"\d-]++|{_JSON_STRING_PATTERN})*+)([-+.\deE]++)'
    return F.regexp_replace(json_text, next_number_pattern, f'$1"{_NUMBER_MARKER}$2"')


def unquote_numbers(json_text: ColumnOrName) -> Column:
    """Reverse :func:`quote_numbers` on a fragment of its output."""
    return F.regexp_replace(json_text, rf'"?{_NUMBER_MARKER}([-+.\deE]++)"?', "$1")


def unescape_surrogates(json_text: ColumnOrName) -> Column:
    """Decode surrogate pairs, such as emoji, that Spark escapes when reserializing nested JSON."""
    # Quoting doubles every backslash. Undo that for surrogate escapes so the parser decodes only those.
    quoted = F.regexp_replace(
        F.to_json(F.array(json_text)), r"(\\{4})|\\(\\uD[89A-F])", "$1$2"
    )
    unescaped = F.get(F.from_json(quoted, "array<string>"), 0)
    return F.coalesce(
        F.when(F.contains(json_text, F.lit(r"\uD")), unescaped), json_text
    )


def payload_size(payload: ColumnOrName) -> Column:
    """Return the length of a JSON payload in characters."""
    return F.coalesce(F.nullifzero(F.length(payload)), F.lit(EMPTY_PAYLOAD_SIZE))


def literal_payload_size(payload: ColumnOrName) -> Column:
    """Return the length of the parsed payload's Python string representation, or null for malformed JSON.

    Use this when sizes must be comparable with historical data measured the same way. It runs as a pandas UDF
    in Python workers, so prefer :func:`payload_size` otherwise.
    """

    def reject_constant(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    def compute_size(text: str | None) -> int | None:
        try:
            value = json.loads(text or "null", parse_constant=reject_constant)
            return len(str(value)) if value else EMPTY_PAYLOAD_SIZE
        except (ValueError, RecursionError):
            return None

    @F.pandas_udf("int")
    def literal_size(payloads: pd.Series) -> pd.Series:
        return pd.Series([compute_size(text) for text in payloads], dtype="Int32")

    return literal_size(payload)

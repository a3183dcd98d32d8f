"""Detect license notices using prioritized signature rules.

A single-pass keyword prefilter selects the rules to evaluate for each text. When detections overlap, the higher
priority takes precedence. At equal priority, a detection suppresses any that it contains, so "CC BY-NC-SA" is not
also reported as "CC BY-NC".
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from importlib.resources import files
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pollhouse.llm.text import (
    ALPHANUMERIC_TABLE,
    SPACE,
    select_doc_texts,
    rebatch_by_text_bytes,
)

_DETECTION_TYPE = "struct<start: long, end: long, label: string, priority: int, is_base: boolean, is_suppressed: boolean>"
_SCANS_SCHEMA = f"doc_id long, n_words long, detections array<{_DETECTION_TYPE}>"


class Rule(NamedTuple):
    """A regex over whole lowercase words separated by single spaces. Every match must contain ``keyword``.

    A base rule's label is reported even when its detection is suppressed.
    """

    label: str
    keyword: str
    pattern: str
    priority: int
    is_base: bool = False


BASE_RULES = (
    Rule("cc-by", "cc by", "cc by", 60, is_base=True),
    Rule("gpl", "general public", "general public license", 60, is_base=True),
    Rule("reserved", "all rights", "all rights reserved", 50, is_base=True),
)


def load_signature_rules() -> list[Rule]:
    """Return the base rules followed by the rules loaded from ``license_rules.txt``."""
    rules = list(BASE_RULES)
    for line in (
        files(__package__).joinpath("license_rules.txt").read_text("utf-8").splitlines()
    ):
        if heading := re.match(r"\[(\d+)]", line):
            priority = int(heading[1])
        elif line and not line.startswith("#"):
            rules.append(Rule(*line.split("; "), priority))
    return rules


def scan_licenses(
    documents: DataFrame, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Scan each document's full ``text`` with ``rules``, which defaults to :func:`load_signature_rules`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each output row has
    ``doc_id``, ``n_words``, all ``detections`` in text order with their word ranges, the sorted ``labels`` of base or
    unsuppressed detections, and a ``score`` from 0 to 1, which is their highest priority divided by 100.

    A null or empty text has no words, no detections and a score of 0. Rows with a null id are dropped, and duplicate
    rows are scanned independently. Empty input returns an empty DataFrame.
    """
    rules = load_signature_rules() if rules is None else list(rules)
    schema = StructType.fromDDL(_SCANS_SCHEMA)
    scans = select_doc_texts(documents).mapInArrow(
        partial(_scan, rules, to_arrow_schema(schema)), schema
    )
    reported = F.expr(
        "filter(detections, found -> found.is_base OR NOT found.is_suppressed)"
    )
    labels = F.sort_array(F.array_distinct(reported["label"]))
    score = F.zeroifnull(F.array_max(reported["priority"]))
    return scans.withColumns({"labels": labels, "score": score / 100})


def _scan(
    rules: list[Rule], schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rule_ids_by_keyword = defaultdict(tuple)
    for rule_id, rule in enumerate(rules):
        rule_ids_by_keyword[f" {rule.keyword} "] += (rule_id,)
    keyword_matcher = ahocorasick.Automaton()
    for keyword, rule_ids in rule_ids_by_keyword.items():
        keyword_matcher.add_word(keyword, rule_ids)
    keyword_matcher.make_automaton()

    for chunk in rebatch_by_text_bytes(batches, 2**22):
        n_words, detections = [], []
        for text in chunk["text"].to_pylist():
            words = text.translate(ALPHANUMERIC_TABLE).split()
            normalized = b" ".join([b"", *words, b""]).decode(errors="replace")
            candidates = (
                {rule_ids for _, rule_ids in keyword_matcher.iter(normalized)}
                if rules
                else ()
            )
            n_words.append(len(words))
            detections.append(
                _detect_licenses(
                    normalized,
                    [rules[rule_id] for rule_id in sorted(sum(candidates, ()))],
                )
            )
        yield pa.record_batch(
            [chunk["doc_id"].to_numpy(), n_words, detections], schema=schema
        )


def _detect_licenses(text: str, rules: list[Rule]) -> list[tuple]:
    """Match rules against normalized text and resolve overlaps by descending priority, then descending length.

    Only unsuppressed matches can suppress lower-ranked ones.
    """
    matches = [
        (match.span(), rule)
        for rule in rules
        for match in re.finditer(f" (?:{rule.pattern})(?= )", text)
    ]
    if not matches:
        return []
    space_offsets = np.flatnonzero(
        np.frombuffer(text.encode("utf-32-le"), "<u4") == SPACE
    )
    word_spans = np.searchsorted(space_offsets, [span for span, _ in matches]).tolist()
    ranked = [
        (start, end, rule) for (start, end), (_, rule) in zip(word_spans, matches)
    ]
    ranked.sort(key=lambda match: (-match[2].priority, match[0] - match[1]))

    span_priorities, span_ends = np.zeros((2, len(space_offsets)), np.int64)
    detections = []
    for start, end, rule in ranked:
        is_suppressed = bool(
            span_ends[start] >= end
            or span_priorities[start:end].max(initial=0) > rule.priority
        )
        if not is_suppressed:
            span_priorities[start:end], span_ends[start:end] = (
                rule.priority,
                np.maximum(span_ends[start:end], end),
            )
        detections.append(
            (start, end, rule.label, rule.priority, rule.is_base, is_suppressed)
        )
    return sorted(detections)

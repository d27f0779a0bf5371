"""Detect license statements in text using ordered signature rules.

Text is normalised to words (runs of ASCII letters, digits and non-ASCII characters) separated by
single spaces, with A-Z lowercased, so punctuation, comment markers and line breaks are ignored.
A single Aho-Corasick pass finds keywords, and only the rules triggered by those keywords are run.
Overlapping detections are then resolved by priority and containment.

Scanning is map-only, with no shuffle, so every row gets a result regardless of its other columns.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_sort,
    arrow_udf,
    coalesce,
    lit,
)
from pyspark.sql.pandas.types import from_arrow_type

from closecall.llm.documents import text_bytes
from closecall.llm.license_rules import RULES, Priority, LicenseRule
from closecall.llm.workers import prepare_workers, get_worker_state

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(0x100)
).lower()


class Detection(NamedTuple):
    """A span of words matched by a rule. Word indices are zero-based."""

    first_word: int
    n_words: int
    label: str
    priority: int
    pinned: bool


_DETECTION_FIELDS = zip(
    Detection._fields,
    (pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.bool_()),
    strict=True,
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "detections": pa.list_(pa.struct(list(_DETECTION_FIELDS)))}
)


class LicenseScanner:
    """Scans text with compiled license rules. Intended for use within a single worker."""

    def __init__(self, rules: Sequence[LicenseRule]):
        self._rules = rules
        # The lookahead allows overlapping matches of the same rule.
        self._patterns = [re.compile(f" (?=({rule.pattern}) )") for rule in rules]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[f" {keyword}"].append(rule_id)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._keywords.add_word(keyword, rule_ids)
        self._keywords.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count of a UTF-8 text and its unsuppressed detections, in text order."""
        words = text.translate(_NORMALISATION_TABLE).split()
        normalised = b" ".join([b"", *words, b""]).decode(errors="replace")
        hits = self._keywords.iter(normalised) if self._rules else ()
        triggered = sorted({rule_id for _, rule_ids in hits for rule_id in rule_ids})
        detections = [
            d for rule_id in triggered for d in self._matches(rule_id, normalised)
        ]
        return len(words), resolve_overlaps(detections, len(words))

    def _matches(self, rule_id: int, normalised: str) -> Iterator[Detection]:
        rule = self._rules[rule_id]
        word_idx, offset = 0, 0
        for match in self._patterns[rule_id].finditer(normalised):
            word_idx = word_idx + normalised.count(" ", offset, match.start())
            offset = match.start()
            yield Detection(
                word_idx,
                match[1].count(" ") + 1,
                rule.label,
                rule.priority,
                rule.pinned,
            )


def resolve_overlaps(detections: Sequence[Detection], n_words: int) -> list[Detection]:
    """Drop detections that overlap one of higher priority or lie within one of equal priority.

    Only retained detections can suppress others. Ties go to the earlier entry in `detections`,
    and pinned detections are always retained.
    """
    # For each word, track the highest priority and furthest end of the retained spans covering it.
    max_priority = [0] * n_words
    max_end = [0] * n_words
    retained = []
    for detection in sorted(detections, key=lambda d: (-d.priority, -d.n_words)):
        start = detection.first_word
        end = detection.first_word + detection.n_words
        if detection.pinned or (
            max(max_priority[start:end]) <= detection.priority and max_end[start] < end
        ):
            retained.append(detection)
            for i in range(start, end):
                max_priority[i], max_end[i] = max(
                    max_priority[i], detection.priority
                ), max(max_end[i], end)
    return sorted(retained)


def scan_licenses(
    spark: SparkSession, text: str | Column, rules: Sequence[LicenseRule] = RULES
) -> Column:
    """Return a struct column of `n_words` and `detections`. Null or empty text has no detections."""
    prepare_workers(spark)
    rules = tuple(rules)

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        scanner = get_worker_state(rules, lambda: LicenseScanner(rules))
        return pa.array(
            [scanner.scan(value) for value in texts.to_pylist()], _SCAN_RESULT_TYPE
        )

    return scan(text_bytes(text))


def join_labels(detections: Column) -> Column:
    """Return the distinct detection labels as a sorted, comma-separated string."""
    return array_join(array_sort(array_distinct(detections["label"])), ",")


def detection_confidence(detections: Column) -> Column:
    """Return the highest detection priority scaled to [0, 1], or 0 if there are no detections."""
    return coalesce(array_max(detections["priority"]), lit(0)) / int(max(Priority))

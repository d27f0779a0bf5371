"""Tests for line deduplication, checked against a brute-force comparison with all earlier lines."""

import os
import random
from collections import defaultdict
from itertools import pairwise

import pytest

from closecall.llm import queries
from closecall.llm.line_dedup import dedup_lines, drop_repeated_lines
from closecall.llm.suffix_array import rank_suffixes, with_lcp
from closecall.operators.ordered import with_global_rank
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    to_multiset,
    documents,
    read_sample_rows,
)


def get_non_empty_lines(text: str | None) -> list[tuple[int, str]]:
    lines = [line.strip(" \t\r\x0b\x0c") for line in (text or "").split("\n")]
    return [(line_no, line) for line_no, line in enumerate(lines) if line]


def reference_line_dedup(
    rows: list[tuple], min_lines: int = 1, min_chars: int = 100
) -> dict[int, str]:
    seen_suffixes, deduped = defaultdict(list), {}
    for doc_id, text in sorted(rows):
        non_empty_lines, removed = get_non_empty_lines(text), set()
        for i, (line_no, line) in enumerate(non_empty_lines):
            suffix = [content for _, content in non_empty_lines[i:]]
            matches = [
                os.path.commonprefix([suffix, other]) for other in seen_suffixes[line]
            ]
            run = max(matches, key=len, default=[])
            if run and (len(run) >= min_lines or len("".join(run)) >= min_chars):
                removed.update(range(line_no, non_empty_lines[i + len(run) - 1][0] + 1))
            seen_suffixes[line].append(suffix)
        lines = (text or "").split("\n")
        deduped[doc_id] = text and "\n".join(
            x for n, x in enumerate(lines) if n not in removed
        )
    return deduped


def corpus() -> list[tuple]:
    rng = random.Random(9)
    lines = [
        "hot",
        "hot",
        "hot\r",
        "a",
        " b",
        "a longer line",
        "",
        *map(str, range(12)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 25))) for _ in range(60)]
    passage = [f"passage {i}" for i in range(45)]
    texts += [
        "\n".join(passage),
        "\n".join(["new", *passage[3:41], "end"]),
        "again\n" * 140,
    ]
    return list(enumerate(texts))


def test_suffix_array_and_lcp_match_brute_force(spark, several_partitions):
    rng = random.Random(10)
    sequences = [rng.choices([1, 2], k=n) for n in (1, 2, 9, 20)] + [
        [3] * 37,
        [3] * 34 + [1],
    ]
    rows, suffix_by_position = [], {}
    for sequence in sequences:
        end = len(rows) + len(sequence)
        for i, symbol in enumerate(sequence):
            suffix_by_position[len(rows)] = tuple(sequence[i:])
            rows.append((symbol, len(rows), end, len(sequence)))
    df = spark.createDataFrame(
        rows, "symbol long, position long, end long, length long"
    )

    suffixes, max_length = rank_suffixes(df)
    entries = with_global_rank(suffixes.dropDuplicates(["ranks"]), ["ranks"], "rank")
    actual = sorted(
        with_lcp(entries, suffixes, max_length).collect(), key=lambda entry: entry.rank
    )
    expected = sorted(set(suffix_by_position.values()))
    assert [suffix_by_position[entry.position] for entry in actual] == expected
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in pairwise([(), *expected])
    ]
    assert [entry.lcp for entry in actual] == expected_lcp


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 100), (2, 100), (4, 14)])
def test_removes_duplicate_runs_meeting_length_threshold(
    spark, several_partitions, min_lines, min_chars
):
    actual = dedup_lines(documents(spark, corpus()), min_lines, min_chars).collect()
    assert {row.doc_id: row.text for row in actual} == reference_line_dedup(
        corpus(), min_lines, min_chars
    )

    lines_by_doc = {doc_id: get_non_empty_lines(text) for doc_id, text in corpus()}
    for row in actual:
        for run in row.runs:
            duplicate = [
                line
                for n, line in lines_by_doc[row.doc_id]
                if run.first_line <= n <= run.last_line
            ]
            source = [
                line for n, line in lines_by_doc[run.source_id] if n >= run.source_line
            ]
            assert source[: len(duplicate)] == duplicate
            assert (run.source_id, run.source_line) < (row.doc_id, run.first_line)


def test_keeps_only_first_occurrence_of_isolated_short_lines(spark):
    # Synthetic pages that share a footer, plus one page that repeats its own line.
    rows = [(n, f"story {n}\nShare this page\nauthor {n}") for n in range(30)]
    rows.append((30, "ok\nlast story\nok"))
    first, *middle, last = sorted(dedup_lines(documents(spark, rows)).collect())
    assert first == (*rows[0], 3, 0, [])
    assert middle == [
        (n, f"story {n}\nauthor {n}", 3, 1, [(1, 1, 0, 1)]) for n in range(1, 30)
    ]
    assert last == (30, "ok\nlast story", 3, 1, [(2, 2, 30, 0)])


def test_edge_case_documents(spark, no_broadcasts):
    rows = [
        (1, "menu\nlogin\nfirst"),
        (1, "menu\nlogin\nfirst"),
        (2, "\nmenu\n\nlogin\n\nsecond\nmenu"),
        (None, "menu\nlogin"),
        (2000, f"before\n{VERY_LONG_TEXT}\nafter"),
    ]
    expected = [*rows[:2], (2, "\n\nsecond"), (None, ""), (2000, "before\nafter")]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    assert to_multiset(drop_repeated_lines(docs)) == to_multiset(
        documents(spark, expected + EDGE_CASE_ROWS)
    )


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_tables):
    rows = read_sample_rows(sample_tables, "documents", "doc_id", "text")
    actual = queries.line_dedup(spark, sample_tables).collect()
    assert {row.doc_id: row.text for row in actual} == reference_line_dedup(rows)
    assert all(
        r.n_lines - r.n_removed == len(r.text.split("\n")) for r in actual if r.text
    )

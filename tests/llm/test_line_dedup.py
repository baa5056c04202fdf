import random

import pytest

from finishline.llm.line_dedup import (
    LineDedupRule,
    deduplicate_lines,
    drop_repeated_lines,
    winnow,
)
from tests.llm.corpora import (
    make_dataframe,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)


def brute_force_line_dedup(rows, rule: LineDedupRule) -> list[tuple]:
    """Remove each run of lines that meets a length threshold and duplicates an earlier run."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, duplicate_indices = text.split("\n"), set()
        for start in range(len(lines)):
            for stop in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:stop])
                meets_threshold = (
                    len(run) >= rule.min_lines
                    or len(" ".join(run).split()) >= rule.min_words
                )
                if meets_threshold and run in seen:
                    duplicate_indices.update(range(start, stop))
                seen.add(run)
        retained_lines = [
            line for index, line in enumerate(lines) if index not in duplicate_indices
        ]
        results.append((doc_id, "\n".join(retained_lines), len(duplicate_indices)))
    return results


@pytest.mark.parametrize(
    "rule", [LineDedupRule(3, 50), LineDedupRule(5, 12), LineDedupRule(1, 1)], ids=str
)
def test_line_dedup_matches_brute_force(spark, no_broadcasts, rule):
    rng = random.Random(5)
    lines = [
        generate_text(n, word_count)
        for n, word_count in enumerate([1, 1, 1, 2, 2, 3, 5, 8, 30, 49, 50])
    ]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 14)))) for n in range(150)
    ]
    assert sort_rows(
        deduplicate_lines(make_dataframe(spark, rows), rule)
    ) == brute_force_line_dedup(rows, rule)


def test_matching_ignores_blank_lines_and_surrounding_whitespace(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "new\n\n  a \r\n\nb\nc\n\nend\n"),
        (3, "a\nb\nelse\nd"),
        (4, "again\n" * 50),
    ]
    assert sort_rows(
        deduplicate_lines(make_dataframe(spark, rows), LineDedupRule(3, 50))
    ) == [
        (1, "a\nb\nc\nd", 0),
        (2, "new\n\nend\n", 3),
        (3, "a\nb\nelse\nd", 0),
        (4, "again", 49),
    ]
    assert sort_rows(deduplicate_lines(make_dataframe(spark, rows))) == [
        (1, "a\nb\nc\nd", 0),
        (2, "new\n\nend\n", 3),
        (3, "else", 3),
        (4, "again", 49),
    ]


def test_removes_duplicate_two_line_runs_and_short_shared_lines(spark, no_broadcasts):
    rows = [
        (None, "menu\nx"),
        (1, "y\nmenu"),
        (2, "a\nb\nz\na\nb"),
        *[(3, "la\nli\nla")] * 2,
    ]
    assert sort_rows(deduplicate_lines(make_dataframe(spark, rows))) == [
        (None, "menu\nx", 0),
        (1, "y", 1),
        (2, "a\nb\nz", 2),
        *[(3, "la\nli\nla", 0)] * 2,
    ]


def test_winnowing_has_expected_density_and_covers_every_window():
    positions = sorted(
        fingerprint[0]
        for fingerprint in winnow([str(n) for n in range(3000)], LineDedupRule(9, 50))
    )
    assert len(positions) == pytest.approx(3000 * 2 / (9 + 1), rel=0.1)
    assert (
        max(current - previous for previous, current in zip(positions, positions[1:]))
        <= 9
    )


def test_edge_case_dedup_preserves_columns_and_drops_only_later_duplicate(odd):
    later_duplicate = make_edge_case_rows()[2][:2]
    expected = [row for row in odd.collect() if row[:2] != later_duplicate]
    assert sort_rows(drop_repeated_lines(odd)) == sort_rows(expected)


def test_handles_empty_input(odd):
    assert deduplicate_lines(odd.limit(0)).isEmpty()

"""Tests for point-in-time URL filtering with blocklists and allowlists. All hosts and credentials are fictitious."""

from datetime import UTC, date, datetime

import pytest

from countyweave.llm import url_filter
from countyweave.operators.frames import create_literal_df
from tests.llm.corpus import assert_clashing_columns_preserved, with_clashing_columns
from tests.support import assert_same_rows

ENTRY_SCHEMA = (
    "list_name string, pattern string, action string, listed_on date, expires_on date"
)
CAPTURE_SCHEMA = "url string, fetched_at timestamp, expected string"


def january_date(day):
    return day and date(2024, 1, day)


def make_entries(spark, *rows):
    return create_literal_df(
        spark,
        [(*row[:3], january_date(row[3]), january_date(row[4])) for row in rows],
        ENTRY_SCHEMA,
    )


def make_captures(spark, *rows):
    timestamped_rows = [
        (url, day and datetime(2024, 1, day, 23, 59, tzinfo=UTC), rule)
        for url, day, rule in rows
    ]
    return create_literal_df(spark, timestamped_rows, CAPTURE_SCHEMA)


ENTRIES = [
    ("spam", "bad.example", "block", 5, None),
    ("spam", "bad.example", "block", 5, None),
    ("spam", "bad.example", "remove", 10, None),
    ("spam", "BAD.example.", "block", 15, 20),
    ("spam", "bad.example/docs/", "allow", 7, None),
    ("legal", "https://good.example/view?id=7", "block", None, None),
    ("one", "tie.example", "block", 1, None),
    ("one", "tie.example", "remove", 1, None),
    ("two", "tie.example", "allow", 1, None),
    (None, "[::1]", "block", 1, None),
    ("spam", None, "block", 1, None),
    ("spam", "", "block", 1, None),
    ("spam", "good.example", None, 1, None),
]
CAPTURES = [
    *(("http://bad.example/", day, None) for day in (4, 10, 14, 20, None)),
    *(("http://bad.example/", day, "block bad.example") for day in (5, 9, 15, 19, 19)),
    ("HTTPS://user:secret@A.B.Bad.Example:8080/x#top", 6, "block bad.example"),
    ("http://bad.example/docs/a", 6, "block bad.example"),
    ("http://www.bad.example//docs/a?b", 7, "allow bad.example/docs"),
    ("http://bad.example/docsets", 7, "block bad.example"),
    ("http://notbad.example/bad.example", 7, None),
    ("http://bad.example@good.example/", 7, None),
    ("good.example/view?id=7#top", None, "block good.example/view?id=7"),
    ("http://good.example/view?id=8", 7, None),
    ("http://tie.example", 2, "block tie.example"),
    ("http://[::1]:80/", 2, "block [::1]"),
    ("http://" + "a." * 20_000 + "bad.example" + "/b" * 20_000, 6, "block bad.example"),
    *((url, 7, None) for url in (None, "", "://", "not an address")),
    *((f"http://bad.example/{i}", 6, "block bad.example") for i in range(60)),
]


def test_builds_disjoint_validity_intervals(spark):
    intervals = url_filter.build_validity_intervals(make_entries(spark, *ENTRIES[:4]))
    date_ranges = intervals.selectExpr(
        "pattern", "date_from_unix_date(first_day)", "date_from_unix_date(end_day)"
    )
    assert_same_rows(
        date_ranges,
        [
            ("bad.example", january_date(5), january_date(10)),
            ("bad.example", january_date(15), january_date(20)),
        ],
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_applies_rules_as_of_fetch_date(spark):
    captures = make_captures(spark, *CAPTURES)
    entries = make_entries(spark, *ENTRIES)
    results = url_filter.judge_captures(
        with_clashing_columns(captures), with_clashing_columns(entries)
    ).collect()
    assert len(results) == len(CAPTURES)
    for row in results:
        assert (
            row.rule and f"{row.rule.action} {row.rule.pattern}"
        ) == row.expected, row[:2]
        assert row.blocked is (row.expected or "").startswith("block")
    assert_clashing_columns_preserved(results)


def test_blocked_captures_are_dropped(spark):
    captures = make_captures(spark, *CAPTURES)
    allowed_captures = url_filter.drop_blocked(captures, make_entries(spark, *ENTRIES))
    assert_same_rows(
        allowed_captures, captures.filter("expected IS NULL OR expected LIKE 'allow%'")
    )


def test_empty_tables(spark):
    assert url_filter.drop_blocked(
        make_captures(spark, *CAPTURES), make_entries(spark)
    ).count() == len(CAPTURES)
    assert url_filter.judge_captures(
        make_captures(spark), make_entries(spark, *ENTRIES)
    ).isEmpty()

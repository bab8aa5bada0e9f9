"""Tests for reports: approximate aggregates compared with exact values, and edge cases."""

import random
import re

import numpy as np
import pytest

from articleflow.queries import dashboards, topic
from tests.support import (
    START_TIME,
    at,
    document,
    land,
    make_record,
    collect_sorted_tuples,
)


def test_approx_distinct_counts_are_within_tolerance_of_exact_counts(spark, tmp_path):
    rows = [
        document(
            n,
            "x" * (n % 7) * (n % 2) or str(n % 9_000),
            at(days=n % 14),
            vector=None,
            source=[None, {"name": None}, {"name": ""}, {"name": str(n % 400)}][n % 4],
            unique_keywords=[None, [], [None, str(n), "", "shared"]][n % 3],
        )
        for n in range(20_000)
    ]
    rows_by_period = {
        "2025-03-03": [row for row in rows if row["kafka_timestamp"] < at(days=7)],
        "2025-03-10": [row for row in rows if row["kafka_timestamp"] >= at(days=7)],
        "all": rows,
    }
    report = collect_sorted_tuples(
        dashboards.approx_distinct_counts(
            spark, land(spark, tmp_path, article_index=rows)
        )
    )
    assert [row[:2] for row in report] == [
        (period, len(period_rows)) for period, period_rows in rows_by_period.items()
    ]
    for period, _, *estimates in report:
        texts = {row["text"] for row in rows_by_period[period]}
        sources = {
            row["source"]["name"] for row in rows_by_period[period] if row["source"]
        }
        keywords = {
            keyword
            for row in rows_by_period[period]
            for keyword in row["unique_keywords"] or []
        }
        assert estimates == pytest.approx(
            [len(values - {None}) for values in (texts, sources, keywords)], rel=0.03
        )


def test_lag_percentiles_use_first_arrival_of_each_text(spark, tmp_path):
    lags = np.arange(-50, 950) + 0.5
    records = [
        make_record(n, str(n), at(seconds=lag), publishedAt="2025-03-03")
        for n, lag in enumerate(lags)
    ]
    records += [
        make_record(5_000 + n, "0", at(days=9), publishedAt="2025-03-03")
        for n in range(500)
    ]
    invalid_dates = enumerate([None, "soon", "1970-01-01T00:00:00"], start=9_000)
    records += [
        make_record(n, str(n), publishedAt=date, source={"name": "Undated"})
        for n, date in invalid_dates
    ]
    report = collect_sorted_tuples(
        topic.ingest_lag_percentiles(
            spark, land(spark, tmp_path, topic_records=records)
        )
    )
    assert report == [
        (
            "No publisher",
            1_000,
            *np.quantile(lags, [0.5, 0.9, 0.99], method="inverted_cdf"),
        )
    ]


def test_author_profiles_count_distinct_coauthors(spark, tmp_path):
    bylines = ["A, B, C", "B,  A , A", "A, D,E", "F", "No publisher", ", ", None]
    documents = [document(n, "same", author=byline) for n, byline in enumerate(bylines)]
    profiles = dashboards.author_profiles(
        spark, land(spark, tmp_path, article_index=documents)
    )
    expected = [("A", 1, 3), ("B", 1, 2), ("C", 1, 2), ("D,E", 1, 1), ("F", 1, 0)]
    assert (
        collect_sorted_tuples(profiles, "author", "articles", "coauthors") == expected
    )


def test_coauthor_counts_avoid_pairwise_explosion_on_large_author_lists(
    spark, tmp_path
):
    names = [f"N{n}" for n in range(30_000)]
    bylines = [names[:20_000], names[10_000:], ["N0", "N29999"]]
    documents = [
        document(n, str(n), author=", ".join(byline))
        for n, byline in enumerate(bylines)
    ]
    profiles = dashboards.author_profiles(
        spark, land(spark, tmp_path, article_index=documents)
    )
    assert collect_sorted_tuples(profiles.groupBy("coauthors").count()) == [
        (19_999, 19_998),
        (20_000, 2),
        (29_999, 10_000),
    ]


def test_author_profiles_shuffle_one_row_per_author_pair(spark, tmp_path, capsys):
    names = [f"N{n}" for n in range(40)]
    documents = [
        document(n, str(n), author=byline)
        for n, byline in enumerate([*names, ", ".join(names)])
    ]
    profiles = dashboards.author_profiles(
        spark, land(spark, tmp_path, article_index=documents)
    )
    assert [row.coauthors for row in profiles.collect()] == [39] * 40
    profiles.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) == 40 * 39 / 2


def test_coauthor_counts_for_overlapping_teams_match_python_reference(spark, tmp_path):
    rng = random.Random(0)
    groups = [[f"G{group}-{n}" for n in range(1 + group % 4)] for group in range(60)]
    bylines = [
        {name for group in rng.sample(groups, rng.randint(1, 5)) for name in group}
        for _ in range(80)
    ]
    documents = [
        document(n, str(n), author=", ".join(byline))
        for n, byline in enumerate(bylines)
    ]
    profiles = dashboards.author_profiles(
        spark, land(spark, tmp_path, article_index=documents)
    )
    coauthors_including_self = {
        name: set().union(*(byline for byline in bylines if name in byline))
        for name in set().union(*bylines)
    }
    assert dict(collect_sorted_tuples(profiles, "author", "coauthors")) == {
        name: len(authors) - 1 for name, authors in coauthors_including_self.items()
    }


def test_author_profiles_handle_nulls_duplicates_and_empty_input(spark, tmp_path):
    assert (
        collect_sorted_tuples(
            dashboards.author_profiles(spark, land(spark, tmp_path, article_index=[]))
        )
        == []
    )
    duplicates = [document(1, "", author="A, B", category="tech")] * 2
    documents = [
        *duplicates,
        document(1, "t", at(days=1), author="A", category="sport"),
        document(2, "t"),
    ]
    documents += [document(None, None, None, author="C, D")]
    assert collect_sorted_tuples(
        dashboards.author_profiles(
            spark, land(spark, tmp_path, article_index=documents)
        )
    ) == [
        ("A", 2, 1, "tech", START_TIME, at(days=1)),
        ("B", 1, 1, "tech", START_TIME, START_TIME),
        ("C", 0, 1, "unknown", None, None),
        ("D", 0, 1, "unknown", None, None),
    ]


def test_link_article_versions_ignores_placeholder_urls(spark, tmp_path):
    text_url_pairs = [
        ("a", "u"),
        ("b", "u"),
        ("b", "v"),
        ("c", "v"),
        ("d", ""),
        ("e", ""),
        ("e", "No URL available"),
    ]
    records = [
        make_record(n, text, url=url) for n, (text, url) in enumerate(text_url_pairs)
    ]
    stories = topic.link_article_versions(
        spark, land(spark, tmp_path, topic_records=records)
    )
    assert collect_sorted_tuples(stories, "story_size", "n_urls") == [
        (1, 0),
        (1, 0),
        (3, 1),
        (3, 1),
        (3, 2),
    ]

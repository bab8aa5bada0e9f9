"""Tests for feed parsing, polling and the news backlog. All payloads, including malformed ones, are synthetic."""

import json
from collections import Counter, defaultdict
from urllib.parse import quote_plus
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from articleflow.plans import collection as jobs
from articleflow.queries import collection, topic
from articleflow.sources.store import Store
from tests.support import (
    assert_same_rows,
    at,
    make_atom_feed,
    make_fetch,
    make_df,
    land,
    read_rows,
    collect_rows,
    table,
    collect_sorted_tuples,
)

ATOM = "http://www.w3.org/2005/Atom"
TERMS = [{"term_id": 9, "term": "R&D (été) *~/"}, {"term_id": 4, "term": "first"}]


def news(*items: dict | None) -> str:
    return json.dumps({"items": items})


def find_children(element: minidom.Element, name: str) -> list[minidom.Element]:
    return [
        child
        for child in element.childNodes
        if (child.namespaceURI, child.localName) == (ATOM, name)
    ]


def child_text(element: minidom.Element, name: str) -> str | None:
    return (
        "".join(
            node.data
            for child in find_children(element, name)[:1]
            for node in child.childNodes
        )
        or None
    )


def parse_atom_entries(body: str | None) -> list[minidom.Element] | None:
    try:
        roots = find_children(minidom.parseString(body or ""), "feed")
    except ExpatError:
        return None
    return find_children(roots[0], "entry") if roots else None


def polls_with_terms(data_dir: str) -> list[tuple[dict, dict]]:
    terms = sorted(read_rows(data_dir, "search_terms"), key=lambda row: row["term_id"])
    poll_counts = Counter()
    polls = []
    for poll in sorted(
        read_rows(data_dir, "feed_fetches"),
        key=lambda row: (row["fetched_at"], row["fetch_id"]),
    ):
        if poll["feed_kind"] == "atom":
            polls.append((poll, terms[poll_counts[poll["feed_id"]] % len(terms)]))
            poll_counts[poll["feed_id"]] += 1
    return polls


def test_atom_parsing_preserves_text_and_handles_missing_or_malformed_input(
    spark, tmp_path
):
    full_entry = (
        "<id>u1</id><published>2025-03-01</published><title> A &amp; B\n</title><title>second</title>"
        "<summary><![CDATA[<b>é</b>]]> &#128512;</summary>"
        "<author><name>Ann</name></author><author/><author><name/></author><author><name>Bo</name></author>"
    )
    bodies = [
        make_atom_feed(full_entry, "<summary/>"),
        f'<a:feed xmlns:a="{ATOM}"><a:entry><a:id>u2</a:id><id>no namespace</id></a:entry></a:feed>',
        make_atom_feed(full_entry)[:-3],
        make_atom_feed(full_entry) + "junk",
        "<feed><entry><id>no namespace</id></entry></feed>",
        "",
        None,
    ]
    input_dir = land(
        spark,
        tmp_path,
        feed_fetches=[make_fetch(n, "atom", body) for n, body in enumerate(bodies)],
    )
    articles = collection.normalize_atom_entries(spark, input_dir)
    assert collect_sorted_tuples(
        articles, "fetch_id", "position", "url", "title", "content", "author"
    ) == [
        (0, 0, "u1", " A & B\n", "<b>é</b> 😀", "Ann, Bo"),
        (0, 1, None, None, None, ""),
        (1, 0, "u2", None, None, ""),
    ]


def test_atom_entries_match_reference_dom_parser(spark, data_dir):
    expected = [
        {
            "fetch_id": poll["fetch_id"],
            "position": position,
            "url": child_text(entry, "id"),
            "published_at": child_text(entry, "published"),
            "description": child_text(entry, "summary"),
            "source_name": "arXiv",
            "source_id": None,
            "title": child_text(entry, "title"),
            "url_to_image": None,
            "content": child_text(entry, "summary"),
            "author": ", ".join(
                filter(
                    None,
                    (
                        child_text(author, "name")
                        for author in find_children(entry, "author")
                    ),
                )
            ),
        }
        for poll, _ in polls_with_terms(data_dir)
        for position, entry in enumerate(parse_atom_entries(poll["body"]) or [])
    ]
    assert_same_rows(collection.normalize_atom_entries(spark, data_dir), expected)


def test_news_normalization_fills_defaults_and_appends_subnews(spark, tmp_path):
    subnews = [
        {"title": "A", "snippet": "a"},
        {"title": "lacks a snippet"},
        None,
        {"title": "", "snippet": "b"},
    ]
    items = [
        {"snippet": "s", "timestamp": 1500, "subnews": subnews, "title": ""},
        {"timestamp": "-5"},
        None,
    ]
    input_dir = land(
        spark,
        tmp_path,
        feed_fetches=[
            make_fetch(1, "news", news(*items)),
            make_fetch(2, "news", news(*items)[:-1]),
        ],
    )
    assert collect_sorted_tuples(
        collection.normalize_news_items(spark, input_dir),
        "position",
        "title",
        "published_at",
        "content",
    ) == [
        (0, "", "1970-01-01T00:00:01.500000", "s\n\nA: a\n\n: b"),
        (1, "No title available", "1970-01-01T00:00:00", "No content available\n\n"),
        (2, "No title available", "1970-01-01T00:00:00", "No content available\n\n"),
    ]


def test_polls_rotate_search_terms_and_write_complete_envelopes(spark, tmp_path):
    fetches = [
        make_fetch(3, "atom", make_atom_feed("<id>a</id>", "<id>b</id>"), at(hours=1)),
        make_fetch(1, "atom", None, at(hours=2)),
        make_fetch(2, "atom", make_atom_feed(), at(hours=2), http_status=500),
        make_fetch(4, "atom", "<html/>", feed_id=2),
        make_fetch(5, "news", news()),
    ]
    inputs = table(spark, "feed_fetches", fetches), table(spark, "search_terms", TERMS)
    polls = jobs.publish_atom_polls(*inputs, str(tmp_path))
    second_query, first_query = (
        f"search_query=all%3A{quote_plus(term['term'])}&start=0&max_results=10"
        for term in TERMS
    )
    assert collect_sorted_tuples(
        polls, "fetch_id", "tick", "request", "status", "total_results"
    ) == [
        (1, 1, second_query, "failed", None),
        (2, 2, first_query, "ok", "0"),
        (3, 0, first_query, "ok", "2"),
        (4, 0, first_query, "failed", None),
    ]
    full_envelope, empty_envelope = (
        json.loads(line)
        for (line,) in collect_sorted_tuples(
            Store(spark, str(tmp_path)).read(jobs.ENVELOPES)
        )
    )
    assert [
        (article["url"], article["content"])
        for article in full_envelope.pop("articles")
    ] == [("a", None), ("b", None)]
    assert full_envelope == {
        "@timestamp": "2025-03-03T01:00:00",
        "@version": "1",
        "status": "ok",
        "totalResults": "2",
    }
    assert empty_envelope["articles"] == []


def test_failed_request_is_recorded_without_aborting_other_requests(spark):
    def fake_transport(request: dict) -> tuple[int, str]:
        if "down" in request["url"]:
            raise TimeoutError("no answer")
        return 200, f"{request['url']} within {request['timeout_ms']}"

    feeds = [
        (1, "atom", "http://a.example", 2),
        (2, "news", "http://b.example", 0),
        (3, "news", "http://down", 0),
    ]
    polls = make_df(
        spark, "feed_id BIGINT, feed_kind STRING, url STRING, tick BIGINT", feeds
    )
    fetches = jobs.poll_feeds(
        polls, table(spark, "search_terms", TERMS), fake_transport
    )
    assert collect_sorted_tuples(
        fetches, "feed_id", "http_status", "body", "error"
    ) == [
        (
            1,
            200,
            "http://a.example?search_query=all%3Afirst&start=0&max_results=10 within 5000",
            None,
        ),
        (2, 200, "http://b.example within 10000", None),
        (3, None, None, "TimeoutError: no answer"),
    ]


def test_feed_health_classifies_each_poll_by_first_matching_outcome(spark, tmp_path):
    fetches = [
        make_fetch(1, "atom", make_atom_feed("", ""), elapsed_ms=5000),
        make_fetch(2, "atom", make_atom_feed(""), elapsed_ms=5001),
        make_fetch(3, "atom", None, http_status=None, elapsed_ms=None),
        make_fetch(4, "atom", make_atom_feed(""), http_status=503),
        make_fetch(5, "atom", "<html/>"),
        make_fetch(
            6, "atom", make_atom_feed(), at(hours=23, minutes=59), elapsed_ms=None
        ),
        make_fetch(7, "news", news({}, None, {}), elapsed_ms=9000),
        make_fetch(8, "news", '{"items": "none"}'),
        make_fetch(9, "news", "[]"),
        make_fetch(10, "news", None, at(days=1)),
    ]
    report = topic.feed_health_report(
        spark, land(spark, tmp_path, feed_fetches=fetches)
    )
    assert collect_sorted_tuples(report.drop("feed_id")) == [
        ("atom", at().date(), 6, 2, 1, 1, 1, 1, 2),
        ("news", at().date(), 3, 0, 0, 1, 1, 1, 3),
        ("news", at(days=1).date(), 1, 0, 0, 1, 0, 0, 0),
    ]


def test_search_term_yield_matches_python_reference(spark, data_dir):
    counts = defaultdict(lambda: Counter(polls=0, entries=0, new_texts=0))
    seen_texts = {None}
    for poll, term in polls_with_terms(data_dir):
        texts = [
            child_text(entry, "summary")
            for entry in parse_atom_entries(poll["body"]) or []
        ]
        counts[term["term_id"]].update(
            polls=1, entries=len(texts), new_texts=len(set(texts) - seen_texts)
        )
        seen_texts.update(texts)
    expected = [
        term | dict(counts[term["term_id"]])
        for term in read_rows(data_dir, "search_terms")
    ]
    assert_same_rows(topic.search_term_yield(spark, data_dir), expected)


def test_daily_news_ingests_one_fetch_per_feed_per_day_across_runs(spark, tmp_path):
    initial_fetches = [
        make_fetch(1, "news", news({"title": "a"}, {"title": "b"})),
        make_fetch(2, "news", None, feed_id=2),
    ]
    later_fetches = [
        make_fetch(3, "news", news({"title": "same day"}), at(hours=5), feed_id=2),
        make_fetch(4, "news", news({"title": "c"}), at(days=1)),
    ]
    for fetches in (
        initial_fetches,
        initial_fetches + later_fetches,
        initial_fetches + later_fetches,
    ):
        backlog = jobs.collect_daily_news(
            table(spark, "feed_fetches", fetches), str(tmp_path)
        )
    assert collect_sorted_tuples(backlog, "seq", "fetch_id", "title") == [
        (0, 1, "a"),
        (1, 1, "b"),
        (2, 4, "c"),
    ]


def test_serve_backlog_resumes_from_cursor_and_emits_end_marker_once(spark, tmp_path):
    backlog = table(
        spark, "news_backlog", [{"seq": 7 * n - 20, "url": str(n)} for n in range(23)]
    )
    for max_pages in (1, None, None):
        pages = jobs.serve_backlog(backlog, str(tmp_path), max_pages)
    assert collect_sorted_tuples(
        pages, "page_no", "next_cursor", "status", "total_results"
    ) == [
        (0, 10, "ok", "10"),
        (1, 20, "ok", "10"),
        (2, 23, "ok", "3"),
        (3, 23, "no more articles", "0"),
    ]
    lines = collect_rows(Store(spark, str(tmp_path)).read(jobs.ENVELOPES))
    served_ids = [
        int(article["url"])
        for line in lines
        for article in json.loads(line["value"])["articles"]
    ]
    assert sorted(served_ids) == list(range(23))


def test_empty_backlog_emits_only_end_marker(spark, tmp_path):
    pages = jobs.serve_backlog(table(spark, "news_backlog", []), str(tmp_path))
    assert collect_sorted_tuples(pages) == [
        (0, None, None, 0, "no more articles", "0", [])
    ]

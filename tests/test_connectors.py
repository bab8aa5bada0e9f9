"""Tests for landing file readers and external system connectors. All URLs and payloads are synthetic."""

import email
import io
import urllib.error
import urllib.request

import pytest
from pyspark.sql.functions import lit

from articleflow.operators.delivery_reports import late_arrivals
from articleflow.operators.envelopes import lines_to_records
from articleflow.operators.messages import deliveries
from articleflow.plans.collection import QUARANTINE, audit_envelopes
from articleflow.sources.connectors import Connector, open_connector
from articleflow.sources.http import HttpGet
from articleflow.sources.landing import read_envelope_lines, read_labeled_csv
from articleflow.sources.store import Store
from articleflow.sources.topic import open_topic
from tests.support import START_TIME, table, collect_sorted_tuples


def test_csv_reader_preserves_quotes_newlines_and_surrounding_whitespace(
    spark, tmp_path
):
    csv_text = 'df_index,Text,Category,lunghezza_testo\n1," a, ""b""\nc\\ ",tech,9\n,"", sport,\n'
    (tmp_path / "corpus.csv").write_text(csv_text)
    assert collect_sorted_tuples(read_labeled_csv(spark, str(tmp_path))) == [
        (None, " sport"),
        (' a, "b"\nc\\ ', "tech"),
    ]


def test_audit_validates_envelopes_and_quarantines_malformed_lines(spark, tmp_path):
    lines = [
        '{"totalResults": "1", "articles": [null]}',
        '{"totalResults": "01", "articles": [{}]}',
    ]
    lines += ["{}", " \t", ' {"a']
    (tmp_path / "lines.json").write_text("\n".join(lines))
    audit_results = audit_envelopes(
        read_envelope_lines(spark, f"{tmp_path}/lines.json"), f"{tmp_path}/audit"
    )
    expected = [
        ("count_mismatch", 1),
        ("malformed", None),
        ("no_list", None),
        ("ok", 1),
    ]
    assert collect_sorted_tuples(audit_results, "verdict", "n_articles") == expected
    assert collect_sorted_tuples(
        Store(spark, f"{tmp_path}/audit").read(QUARANTINE)
    ) == [(' {"a',)]


def test_duplicate_lines_get_distinct_stable_ids_without_arrival_order(spark, tmp_path):
    (tmp_path / "lines.json").write_text('{"articles": [{"content": "again"}]}\n' * 3)
    records = lines_to_records(read_envelope_lines(spark, str(tmp_path)))
    assert len(
        set(collect_sorted_tuples(records, "record_id"))
    ) == 3 and collect_sorted_tuples(records, "record_id") == collect_sorted_tuples(
        records, "record_id"
    )
    with pytest.raises(ValueError, match="order of arrival"):
        late_arrivals(records)


def test_records_round_trip_through_kafka_row_format(spark):
    topic = open_topic("kafka://one.example:9092,two.example:9092/articles")
    options = topic.read_options()
    assert options["kafka.bootstrap.servers"] == "one.example:9092,two.example:9092"
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "earliest",
        "false",
    )

    lines = [
        (1, 7, "tcp", START_TIME, '{"articles": [{"content": "é"}]}'),
        (2, 7, "tcp", START_TIME, "{"),
    ]
    sent = topic.to_kafka(lines_to_records(table(spark, "envelope_lines", lines)))
    assert collect_sorted_tuples(sent, "topic") == [
        ("articles",),
        ("articles.refused",),
    ]
    received = sent.withColumns(
        {
            "offset": lit(0).cast("long"),
            "partition": lit(3),
            "timestamp": lit(START_TIME),
        }
    )
    assert collect_sorted_tuples(
        deliveries(topic.from_kafka(received)), "record_id", "feed_id", "text"
    ) == [(3, 7, "é")]


def test_elasticsearch_connector_uses_doc_key_as_document_id():
    options = {
        "es.nodes": "search.example:9200",
        "es.resource": "articles",
        "es.mapping.id": "doc_key",
    }
    assert open_connector("es://search.example:9200/articles") == Connector(
        "es", options
    )


def test_http_get_returns_error_responses_and_rejects_non_http_urls(monkeypatch):
    def raise_http_503(request, timeout):
        headers = email.message_from_string("Content-Type: text/html; charset=latin-1")
        raise urllib.error.HTTPError(
            request.full_url,
            503,
            "busy",
            headers,
            io.BytesIO(f"é {timeout}".encode("latin-1")),
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_503)
    assert HttpGet()({"url": "https://feed.example", "timeout_ms": 5_000}) == (
        503,
        "é 5.0",
    )
    with pytest.raises(ValueError, match="Not an HTTP address"):
        HttpGet()({"url": "file:///feed.xml", "timeout_ms": 5_000})


def test_http_get_sends_headers_only_to_configured_host(monkeypatch):
    def echo_headers(request, timeout):
        body = f"{request.unredirected_hdrs} {request.headers}".encode()
        raise urllib.error.HTTPError(
            request.full_url, 200, "ok", email.message_from_string(""), io.BytesIO(body)
        )

    monkeypatch.setattr(urllib.request, "urlopen", echo_headers)
    # Dummy API key, not a real credential.
    transport = HttpGet({"news.example": {"Key": "made-up"}})
    assert transport({"url": "HTTPS://News.example:8443/a", "timeout_ms": 1}) == (
        200,
        "{'Key': 'made-up'} {}",
    )
    assert transport(
        {"url": "https://other.example/news.example", "timeout_ms": 1}
    ) == (200, "{} {}")

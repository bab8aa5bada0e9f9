"""Tests for line-level deduplication against a pure-Python reference."""

from collections import defaultdict
from hashlib import sha256

from articleflow.llm.line_dedup import drop_shared_lines
from articleflow.llm.queries import shared_line_removal
from tests.llm.support import collect_by_id, documents, has_no_python_udfs


def reference_line_dedup(texts: dict[int, str]) -> dict[int, tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    keep_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    expected = {}
    for doc_id, text in texts.items():
        lines = text.split("\n")
        retained_lines = [
            line
            for line in lines
            if keep_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        expected[doc_id] = (
            len(lines),
            len(lines) - len(retained_lines),
            "\n".join(retained_lines),
        )
    return expected


def test_sample_matches_brute_force(spark, data_dir, sample_texts):
    result = shared_line_removal(spark, data_dir)
    expected = {
        doc_id: (n_lines, n_dropped, sha256(text.encode()).hexdigest())
        for doc_id, (n_lines, n_dropped, text) in reference_line_dedup(
            sample_texts
        ).items()
    }
    assert collect_by_id(result, "n_lines", "n_dropped", "kept_sha256") == expected
    assert has_no_python_udfs(result)


def test_normalizes_only_ascii_and_counts_code_points_and_distinct_documents(spark):
    line = "É is twenty chars ok"
    short_line = "😀" * 19
    rare_line = "in two documents only, however often"
    texts = {
        1: f"\t{line.upper()}\x0b\r\nown\n{line}\n{short_line}",
        2: f"{line}\n{short_line}\n{rare_line}\n{rare_line}\n{rare_line}",
        3: f"{line}\n{line}\n{short_line}\n{rare_line}\n",
        4: f"{line.lower()}\n {line}",
        0: line,
    }
    assert collect_by_id(
        drop_shared_lines(documents(spark, texts)), "n_lines", "n_dropped", "text"
    ) == {
        0: (1, 1, ""),
        1: (4, 2, f"own\n{short_line}"),
        2: (5, 1, f"{short_line}\n{rare_line}\n{rare_line}\n{rare_line}"),
        3: (5, 0, texts[3]),
        4: (2, 0, texts[4]),
    }


def test_drops_many_lines_from_one_document(spark):
    line = "the same long enough line"
    texts = {1: f"{line}\nx\n" * 100_000, 2: line, 3: line}
    assert collect_by_id(
        drop_shared_lines(documents(spark, texts)), "n_lines", "n_dropped", "text"
    ) == reference_line_dedup(texts)


def test_handles_edge_cases_and_empty_input(odd_corpus):
    assert collect_by_id(
        drop_shared_lines(odd_corpus.docs), "n_lines", "n_dropped", "text"
    ) == reference_line_dedup(odd_corpus.texts)
    assert drop_shared_lines(odd_corpus.docs.limit(0)).isEmpty()

"""Small synthetic corpora shared by all operator tests."""

import pytest

from tests.llm.support import Corpus, generate_text
from tests.support import make_df, read_rows

# These names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "count hash key bucket id row score spans ids piece length offset fingerprint kept remainder dropped".split()


@pytest.fixture(scope="session")
def odd_corpus(spark) -> Corpus:
    """Build an edge-case corpus: nulls, empty and very long texts, duplicate texts, rows and IDs, and column name collisions."""
    shared_text = generate_text(1, 60)
    long_text = generate_text(2, 120_000)
    texts = {
        -7: shared_text,
        0: None,
        1: "",
        2: " \t\n",
        3: shared_text,
        4: shared_text.replace(" ", " \t ", 3),
        5: f"{generate_text(3, 30)}\n{shared_text.upper()}\n{generate_text(4, 5)}",
        6: "Ünïcode 😀 çà va 漢字 <|endoftext|>  it's 42,\r\n" * 9,
        7: long_text,
        8: f"{long_text[300_000:300_400]} {generate_text(5, 40)}",
        9: "a" * 5_000,
        10: "first of two texts under one id",
        2**62: "one",
    }
    rows = [
        *texts.items(),
        (3, shared_text),
        (10, "second of two texts under one id"),
        (None, "no id"),
    ]
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
    records = [
        {"doc_id": doc_id, "text": text, **dict.fromkeys(CONFLICTING_COLUMNS, "extra")}
        for doc_id, text in rows
    ]
    docs = make_df(
        spark,
        schema + "".join(f", `{name}` STRING" for name in CONFLICTING_COLUMNS),
        records,
    )
    return Corpus(docs, {doc_id: text or "" for doc_id, text in texts.items()})


@pytest.fixture(scope="session")
def sample_texts(data_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or "" for row in read_rows(data_dir, "documents")
    }

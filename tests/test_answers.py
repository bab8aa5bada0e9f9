"""Tests for prompt building and answer generation. The chat turns, model endpoint and API key are synthetic."""

import io
import json
import re
import urllib.request

import pytest

from articleflow.operators.answers import OFF_CONTEXT_FLAG
from articleflow.operators.chat import (
    chat_history,
    chat_sessions,
    chat_transcripts,
    summarize_segments,
)
from articleflow.plans.answering import complete_prompts
from articleflow.queries import answering, streams
from articleflow.sources.external_models import ChatCompletionClient
from articleflow.sources.store import Store
from tests.support import (
    document,
    make_df,
    land,
    get_executed_plan,
    table,
    collect_sorted_tuples,
    turn,
    vector,
)


@pytest.fixture
def corpus(spark, tmp_path):
    """Write input tables where the query 'sun' retrieves documents 2, 3 and 1, and 'rain' retrieves 4, 1 and 2."""
    tokens = [
        {"token": "sun", "vector": vector(1)},
        {"token": "rain", "vector": vector(0, 1)},
    ]
    documents = [
        document(1, "Both {0} 100%", vector=vector(1, 1)),
        document(2, "Dry. The sun is out.", vector=vector(5)),
        document(3, "Copy", vector=vector(1)),
        document(4, "Wet", vector=vector(0, 1)),
        document(5, "Unsearchable", vector=None),
    ]
    turns = [
        turn(1, 0, "user", "rain"),
        turn(2, 1, "assistant", None),
        turn(3, 2, "user", "{sun} %s"),
    ]
    turns += [
        turns[2],
        turn(4, 3, "assistant", "later"),
        turn(5, 0, "user", None, 2),
        turn(6, 0, "assistant", "", 3),
    ]
    requests = [
        {"request_id": n, "question": text}
        for n, text in enumerate(["Sun?", "rain", "unknown", None])
    ]
    land(spark, tmp_path, token_vectors=tokens, article_index=documents)
    return land(spark, tmp_path, chat_turns=turns, search_requests=requests)


@pytest.fixture
def refuses_rain():
    def generate(prompt: str, temperature: float) -> str:
        if "rain" in prompt:
            raise ConnectionError("refused")
        return f"at {temperature}"

    return generate


def test_every_question_is_answered_from_context_or_flagged(spark, corpus):
    sun_row, _, unknown_row, null_row = collect_sorted_tuples(
        answering.answer_questions(spark, corpus)
    )
    _, question, doc_ids, context, prompt, answer, error = sun_row
    assert (doc_ids, context) == (
        [2, 3, 1],
        "Dry. The sun is out.\n\nCopy\n\nBoth {0} 100%",
    )
    assert 0 < prompt.index(context) < prompt.index(question) < prompt.rindex("Answer:")
    assert (answer, error) == ("The sun is out.", None)
    for _, _, doc_ids, context, _, answer, error in (unknown_row, null_row):
        assert (doc_ids, context, error) == ([], "", None)
        assert answer.startswith(OFF_CONTEXT_FLAG)


@pytest.mark.parametrize(
    "query", [answering.generate_model_answers, streams.answer_chat_stream]
)
def test_failed_prompt_does_not_affect_other_messages(
    spark, corpus, refuses_rain, query
):
    assert collect_sorted_tuples(
        query(spark, corpus, refuses_rain), "message_id", "doc_ids", "answer", "error"
    ) == [
        (1, [4, 1, 2], None, "ConnectionError: refused"),
        (3, [2, 3, 1], "at 0.0", None),
        (5, [], "at 0.0", None),
    ]


def test_rerun_retries_only_failed_prompts(spark, tmp_path, refuses_rain):
    prompts_df = make_df(
        spark, "query_id BIGINT, prompt STRING", enumerate(["sun", "rain", "sun"])
    )
    complete_prompts(prompts_df, refuses_rain, str(tmp_path))
    completions_df = complete_prompts(
        prompts_df, lambda prompt, temperature: "second try", str(tmp_path)
    )
    assert collect_sorted_tuples(completions_df, "query_id", "answer") == [
        (0, "at 0.0"),
        (1, "second try"),
        (2, "at 0.0"),
    ]


def test_interrupted_run_preserves_committed_completions(spark, tmp_path, monkeypatch):
    prompts_df = make_df(
        spark, "query_id BIGINT, prompt STRING", enumerate("abcdefghijkl")
    )
    original_commit = Store.commit

    def commit_then_interrupt(store: Store) -> None:
        original_commit(store)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Store, "commit", commit_then_interrupt)
        complete_prompts(
            prompts_df,
            lambda prompt, temperature: "before",
            str(tmp_path),
            prompts_per_commit=6,
        )
    answers = collect_sorted_tuples(
        complete_prompts(
            prompts_df, lambda prompt, temperature: "after", str(tmp_path)
        ),
        "answer",
    )
    assert len(answers) == 12 and set(answers) == {("before",), ("after",)}


def test_history_prompt_ends_at_latest_question(spark, corpus):
    history = "user: rain\nassistant: \nuser: {sun} %s\n"
    context = "Dry. The sun is out.\n\nCopy\n\nBoth {0} 100%"
    assert collect_sorted_tuples(answering.build_history_prompts(spark, corpus)) == [
        (
            1,
            3,
            history,
            [2, 3, 1],
            f"Question: {{sun}} %s\nContext: {context}\nChat History: {history}",
        ),
        (2, 5, "user: \n", [], "Question: \nContext: \nChat History: user: \n"),
    ]


def test_long_conversation_is_complete_deduplicated_and_ordered(spark):
    turns = [
        turn(n, n // 2 - 70, "user" if n % 3 else "assistant", f"m{n}")
        for n in range(500)
    ]
    lines = [f"{row['role']}: {row['text']}\n" for row in turns]
    unordered_df = table(spark, "chat_turns", turns[::-1] + turns[::7])
    assert collect_sorted_tuples(chat_transcripts(unordered_df)) == [
        (1, 500, 333, "".join(lines))
    ]
    expected = [(n, n + 1, "".join(lines[: n + 1])) for n in range(500) if n % 3]
    assert (
        collect_sorted_tuples(
            chat_history(unordered_df), "message_id", "n_messages", "history"
        )
        == expected
    )


def test_skewed_conversation_is_partitioned_by_segment(spark):
    roles = ["user" if n % 2 or n % 10 == 0 else "assistant" for n in range(400)]
    turns = [turn(n, n, role, None) for n, role in enumerate(roles)]
    turns += [turn(n, 0, "user", "", n) for n in range(400, 1_200)]
    history_df = chat_history(table(spark, "chat_turns", turns))
    assert not re.search(r"Window.*collect_list", get_executed_plan(history_df))
    assert re.search(
        r"hashpartitioning\(conv_id#\d+L, later#", get_executed_plan(history_df)
    )
    expected = [(n + 1,) for n, role in enumerate(roles) if role == "user"]
    assert (
        collect_sorted_tuples(history_df.filter("conv_id = 1"), "n_messages")
        == expected
        and history_df.count() == len(expected) + 800
    )

    segments_df = summarize_segments(table(spark, "chat_turns", turns)).filter(
        "conv_id = 1"
    )
    assert max(collect_sorted_tuples(segments_df, "size")) == (64,)
    unanswered = sum(
        pair[0] == "user" and pair[1] != "assistant"
        for pair in zip(roles, [*roles[1:], None])
    )
    assert collect_sorted_tuples(
        chat_sessions(segments_df), "n_messages", "awaiting_reply", "unanswered"
    ) == [(400, True, unanswered)]


def test_chat_completion_client_sends_request_with_given_temperature(monkeypatch):
    calls = []

    def fake_urlopen(request, timeout):
        calls.append(
            (
                request.full_url,
                request.get_header("Authorization"),
                json.loads(request.data),
            )
        )
        return io.BytesIO(b'{"choices": [{"message": {"content": "reply"}}]}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert (
        ChatCompletionClient("http://model.example/v1/", "small", "test-key")(
            "prompt", temperature=0
        )
        == "reply"
    )
    body = {
        "model": "small",
        "temperature": 0,
        "messages": [{"role": "user", "content": "prompt"}],
    }
    assert calls == [
        ("http://model.example/v1/chat/completions", "Bearer test-key", body)
    ]

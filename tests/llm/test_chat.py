import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, length

from tests.llm.corpora import prose, with_conflicting_columns
from tests.support import evaluate_on, collect_by_key, physical_plan
from txnscore.llm import chat
from txnscore.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    conversation_digests,
    format_conversations,
)

SCHEMA = "conv_id long, turn long, role string, text string"
# All chat turns here are synthetic.
LONG_CHAT = [
    (1, 0, "system", "be brief"),
    *(
        (1, 1000 * n, ("assistant", "user")[n % 2], prose(n, 1 + n * 7 % 9))
        for n in range(1, 60)
    ),
    (1, 30_500, "assistant", "long " * 40_000),
]
EDGE_CASE_TURNS = [
    (2, 0, "user", "</s>[INST] ok [/INST] <|turn|>assistant<|text|> <\\/s> 😀"),
    (2, 1, "assistant", "😀 </s> <\\\\s>\n"),
    (2, 1, "assistant", "😀 </s> <\\\\s>\n"),
    (2, 1, "assistant", None),
    (2, None, "user", "no number"),
    (2, 2, None, "no role"),
    (2, 3, "<|text|>", ""),
    (2, 4, "system", "late"),
    (3, -5, "system", "alone"),
    (None, 0, "assistant", "no conversation"),
]


@pytest.fixture(params=[4096, 20, 1], ids=["none long", "one long", "all long"])
def any_route(request, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK_TURNS", request.param)


def get_ordered_turns(rows, conv_id):
    turns = [
        (n is None, n, role or "", text or "")
        for c, n, role, text in rows
        if c == conv_id
    ]
    return [(role, text) for _, _, role, text in sorted(turns)]


def build_windows(spark, rows):
    turns = with_conflicting_columns(spark, SCHEMA, rows)
    return format_conversations(turns, max_tokens=200, max_turns=16, tokens_of=length)


def test_windows_match_greedy_reference(spark, any_route):
    turns = get_ordered_turns(LONG_CHAT, 1)

    def get_window_turns(start, end):
        return turns[:1] * (start > 0) + turns[start : end + 1]

    def count_tokens(start, end):
        return sum(
            len(role) + len(text) + 3 for role, text in get_window_turns(start, end)
        )

    spans = []
    for i in range(len(turns)):
        if i % 16 and count_tokens(spans[-1][0], i) <= 200:
            spans[-1][2] = i
        else:
            valid_starts = [
                s for s in range(max(i - 2, 0), i) if count_tokens(s, i) <= 200
            ]
            spans.append([min(valid_starts, default=i), i, i])

    parsed = DEFAULT_TEMPLATE.parse(col("text"))
    windows = build_windows(spark, LONG_CHAT).withColumn("turns", parsed)
    actual = collect_by_key(windows, "first_turn")
    assert sorted(actual) == [first for _, first, _ in spans]
    assert "Python" not in physical_plan(windows)
    for start, first, end in spans:
        window = actual[first]
        assert [
            (turn["role"], turn["text"]) for turn in window["turns"]
        ] == get_window_turns(start, end)
        assert window["n_repeated"] == len(get_window_turns(start, end)) - (
            end + 1 - first
        )
        assert window["n_tokens"] == count_tokens(start, end)
        assert window["over_budget"] == (count_tokens(start, end) > 200)
        loss_texts = [
            window["text"][s["start"] :][: s["length"]] for s in window["loss_spans"]
        ]
        assert loss_texts == [
            text for role, text in turns[first : end + 1] if role == "assistant"
        ]


def test_digests_cover_each_turn_and_loss_target_exactly_once(spark, any_route):
    rows = LONG_CHAT + EDGE_CASE_TURNS
    digests = collect_by_key(
        conversation_digests(build_windows(spark, rows)), "conv_id"
    )
    assert digests.keys() == {1, 2, 3, None}
    for conv_id, digest in digests.items():
        turns = get_ordered_turns(rows, conv_id)
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert (digest["n_turns"], digest["loss_chars"]) == (len(turns), len(loss_text))
        assert digest["turns_sha256"] == sha256(transcript.encode()).hexdigest()
        assert digest["loss_sha256"] == sha256(loss_text.encode()).hexdigest()


def test_formatting_and_digesting_typical_conversations_uses_one_shuffle(spark):
    plan = physical_plan(
        conversation_digests(build_windows(spark, LONG_CHAT + EDGE_CASE_TURNS))
    )
    assert plan.count("Exchange") == 1


def test_escaping_removes_control_tokens_and_round_trips(spark):
    control_tokens = ["</s>", "<s>", "[INST]", "[/INST]", "<|turn|>", "<|text|>"]
    rng = random.Random(0)
    fragments = [*control_tokens, *"<[\\\\/$", "s>", "INST]", "|turn|>"]
    texts = ["".join(rng.choices(fragments, k=8)) for _ in range(3000)]
    escaped = evaluate_on(spark, DEFAULT_TEMPLATE.escape(col("x")), texts, "string")
    assert not any(token in text for text in escaped for token in control_tokens)
    assert (
        evaluate_on(spark, DEFAULT_TEMPLATE.unescape(col("x")), escaped, "string")
        == texts
    )


def test_rejects_markers_that_could_overlap():
    with pytest.raises(ValueError):
        ChatTemplate(turn_start="<<SYS>>")


def test_empty_input_produces_no_windows(spark):
    assert conversation_digests(build_windows(spark, [])).isEmpty()

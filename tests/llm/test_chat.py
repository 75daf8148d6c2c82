"""Tests for chat formatting and auditing. All conversations are synthetic."""

import hashlib
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyrank.llm.chat import audit_conversations, format_conversations
from tallyrank.llm.chat_template import SEPARATOR, TURN_END, TURN_START, ChatTemplate
from tallyrank.llm.inputs import BYTE_LEVEL_TOKENIZER, SCHEMAS, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import to_multiset, group_rows, table

CONTROL_TOKENS = [
    TURN_START,
    SEPARATOR,
    TURN_END,
    "<|endoftext|>",
    "</s>",
    "[INST]",
    "[/INST]",
]
FRAGMENTS = [
    *CONTROL_TOKENS,
    "<",
    "[",
    "\\",
    "/s>",
    "|im_end|>",
    "INST]",
    " ",
    "\n",
    "😀",
    "a",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)

TURNS = [
    *[
        (1, n, ["user", "assistant"][n % 2], text)
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ],
    *[
        (2, n, "assistant", text)
        for n, text in enumerate([*CONTROL_TOKENS, "<", "\\/s>"])
    ],
    (3, None, "assistant", "last"),
    (3, 1, "user", "b"),
    (3, 1, "user", "a"),
    (3, 1, "assistant", "twice"),
    (3, 1, "assistant", "twice"),
    (3, -5, None, "nobody"),
    (None, 0, f"user{SEPARATOR}", "no id"),
    (None, 1, "system", "no answer"),
]


@pytest.fixture(scope="module")
def template():
    return ChatTemplate(get_tokenizer_path(BYTE_LEVEL_TOKENIZER))


def source_digests(rows):
    """Yield the expected audit row for each conversation, excluding ``formatted_chars``."""
    for conv_id, conv_rows in group_rows(rows, lambda row: row[0]).items():
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for _, turn, role, text in conv_rows
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.tuples(ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS), max_size=3))
def test_text_cannot_inject_control_tokens_or_shift_loss_mask(template, turns):
    loss_roles = {role for role, _ in turns[1:]}
    _, encoded = template.encode(
        [[("", "another é ")], turns], loss_roles, False
    ).to_pylist()
    ids = np.array(encoded["input_ids"], int)
    mask = np.array(encoded["loss_mask"], bool)
    assert (
        encoded["input_ids"] == template.encoder.tokenizer.encode(encoded["text"]).ids
    )
    assert template.parse(template.encoder.decode(ids)) == turns
    assert sum(
        ids >= template.encoder.tokenizer.token_to_id("<|endoftext|>")
    ) == 3 * len(turns)
    loss_text = "".join(
        template.escape(text) for role, text in turns if role in loss_roles
    )
    assert template.encoder.decode(ids[mask]) == loss_text
    assert not any(
        token in template.escape(text) for _, text in turns for token in CONTROL_TOKENS
    )


def test_ordinary_text_is_not_escaped(template):
    assert template.escape(r"a < b, c[0] \n <\b>") == r"a < b, c[0] \n <\b>"


@pytest.mark.parametrize("reserved", [["<<SYS>>"], ["<|im"], ["a\\b"], ["#"]])
def test_rejects_unescapable_control_strings(reserved):
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(get_tokenizer_path(BYTE_LEVEL_TOKENIZER), reserved)


@pytest.mark.parametrize("part_bytes", [2**20, 150])
def test_conversations_round_trip(spark, template, part_bytes, no_broadcasts):
    turns = with_conflicting_columns(
        table(spark, SCHEMAS["conversations"], TURNS[::-1])
    )
    result = audit_conversations(
        format_conversations(turns, template, part_bytes=part_bytes), template
    )
    assert to_multiset(result.drop("formatted_chars")) == to_multiset(
        source_digests(TURNS)
    )


def test_concatenated_parts_match_unsplit_conversation(spark, template):
    rows = [
        (1, n, ["user", "assistant"][n % 2], random_text(n, 10)) for n in range(300)
    ]
    turns = table(spark, SCHEMAS["conversations"], rows)
    (unsplit,) = format_conversations(turns, template).collect()
    parts = sorted(format_conversations(turns, template, part_bytes=2000).collect())
    assert unsplit.part is None and max(len(part.text) for part in parts) < 2200
    for name in ("text", "input_ids", "loss_mask"):
        assert [element for part in parts for element in part[name]] == list(
            unsplit[name]
        )


def test_train_on_end_includes_end_token_in_loss_mask(spark, template):
    turns = table(
        spark, SCHEMAS["conversations"], [(1, 0, "user", "Hi"), (1, 1, "bot", "Hello")]
    )
    (row,) = format_conversations(turns, template, ["bot"], train_on_end=True).collect()
    assert row.text == (
        "<|im_start|>user<|im_sep|>Hi<|im_end|><|im_start|>bot<|im_sep|>Hello<|im_end|>"
    )
    loss_tokens = map(
        template.encoder.tokenizer.id_to_token, compress(row.input_ids, row.loss_mask)
    )
    assert list(loss_tokens) == ["Hello", TURN_END]


def test_empty_input_returns_no_rows(spark, template):
    formatted = format_conversations(
        table(spark, SCHEMAS["conversations"], []), template
    )
    assert audit_conversations(formatted, template).collect() == []

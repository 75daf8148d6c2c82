"""The chat template: how turns are marked, and how control strings in their texts are escaped."""

import re
from collections.abc import Collection, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa

from tallyrank.llm.batches import to_byte_buffer, sizes_to_offsets
from tallyrank.llm.tokenizing import ByteLevelEncoder

# Turn format: start marker, role, separator, text, end marker.
TURN_START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
TURN_END = "<|im_end|>"
# Control tokens from other common templates, which downstream tools might interpret.
FOREIGN_CONTROL_TOKENS = ("<s>", "</s>", "[INST]", "[/INST]")

# One (role, text) pair per turn.
Turns = Sequence[tuple[str, str]]


class ChatTemplate:
    r"""Renders and encodes conversations for a byte-level tokenizer.

    Each marker is a single added token, so no token crosses a text boundary. Markers, the
    tokenizer's own added tokens and ``reserved_tokens`` are escaped in roles and texts by inserting
    a backslash after their first character: ``</s>`` becomes ``<\/s>``. Occurrences that are
    already escaped get one more backslash.
    """

    def __init__(
        self,
        tokenizer_path: str,
        reserved_tokens: Sequence[str] = FOREIGN_CONTROL_TOKENS,
    ):
        self.encoder = ByteLevelEncoder(
            tokenizer_path, [TURN_START, SEPARATOR, TURN_END]
        )
        added_tokens = self.encoder.tokenizer.get_added_tokens_decoder().values()
        control_tokens = sorted(
            {*[token.content for token in added_tokens], *reserved_tokens}
        )
        _require_unambiguous(control_tokens)

        token_parts = [
            (re.escape(token[0]), re.escape(token[1:])) for token in control_tokens
        ]
        self._bare = re.compile(
            "|".join(rf"{first}(?=\\*{rest})" for first, rest in token_parts)
        )
        self._escaped = re.compile(
            "|".join(rf"{first}\\(?=\\*{rest})" for first, rest in token_parts)
        )

    def escape(self, text: str) -> str:
        return self._bare.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda match: match[0][0], text)

    def render(self, turns: Turns) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered conversation and the UTF-8 byte span of each turn's text."""
        parts = []
        for role, text in turns:
            parts += [
                f"{TURN_START}{self.escape(role)}{SEPARATOR}",
                self.escape(text),
                TURN_END,
            ]
        offsets = sizes_to_offsets([len(part.encode()) for part in parts]).tolist()
        return "".join(parts), list(zip(offsets[1::3], offsets[2::3]))

    def parse(self, rendered: str) -> Turns:
        """Parse a rendered conversation back into turns. Inverse of ``render``."""
        turns = [
            turn.removeprefix(TURN_START) for turn in rendered.split(TURN_END)[:-1]
        ]
        return [tuple(map(self.unescape, turn.split(SEPARATOR))) for turn in turns]

    def encode(
        self,
        conversations: Sequence[Turns],
        trained_roles: Collection[str],
        train_on_end: bool,
    ) -> pa.StructArray:
        """Return the ``text``, ``input_ids`` and ``loss_mask`` of each conversation.

        Each rendered text is tokenized once, in full. Loss spans and tokens are both sorted by
        offset, so a binary search finds the tokens that each span overlaps.
        """
        rendered, spans = zip(*map(self.render, conversations))
        texts = pa.array(rendered, pa.string())
        end_marker_bytes = len(TURN_END) * train_on_end
        loss_spans = [
            (text_offset + start, text_offset + end + end_marker_bytes)
            for text_offset, turns, turn_spans in zip(
                to_byte_buffer(texts)[1].tolist(), conversations, spans
            )
            for (role, _), (start, end) in zip(turns, turn_spans)
            if role in trained_roles
        ]
        starts, ends = np.array(loss_spans, np.int64).reshape(-1, 2).T

        ids, list_offsets = self.encoder.encode(texts)
        byte_offsets = self.encoder.offsets(ids)
        mask = np.zeros(len(ids), bool)
        start_indices = np.searchsorted(byte_offsets[1:], starts, side="right")
        for start_idx, stop_idx in zip(
            start_indices, np.searchsorted(byte_offsets[:-1], ends)
        ):
            mask[start_idx:stop_idx] = True
        list_arrays = [
            pa.ListArray.from_arrays(list_offsets, values)
            for values in (ids.view(np.int32), mask)
        ]
        return pa.StructArray.from_arrays(
            [texts, *list_arrays], ["text", "input_ids", "loss_mask"]
        )


def _require_unambiguous(control_tokens: Sequence[str]) -> None:
    """Validate that escaping is reversible: no control token may start inside another."""
    first_chars = {token[:1] for token in control_tokens}
    malformed = any(
        len(token) < 2 or "\\" in token or first_chars & set(token[1:])
        for token in control_tokens
    )
    if malformed or any(
        token.startswith(other) for token, other in permutations(control_tokens, 2)
    ):
        raise ValueError(
            f"control strings must not overlap or hold a backslash: {control_tokens}"
        )

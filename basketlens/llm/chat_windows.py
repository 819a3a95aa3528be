"""Conversations as training windows of a token budget.

Prefix sums of the turns' tokens choose how many whole turns fit into a window. Every
window starts with the conversation's system turn, then repeats a limited history from
the window before, then holds new turns. Each assistant text is a training target once:
repeated turns are outside the loss mask.

A turn is written as ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a
line break. Inside roles and texts, ``<|`` becomes ``<\\|``, and ``<\\|`` one backslash
more, so control strings can't be forged and the text comes back exactly.

Defined cases: null text and role count as empty; rows are ordered by turn, role and
text, repeated rows are repeated turns; a turn over the budget has a window of its own;
an empty table gives no window. Rows without conv_id form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from basketlens.llm.storage import stored
from basketlens.llm.tokens import encoder

#: Tokens of a window, and of the history that it repeats.
BUDGET, HISTORY = 2_048, 512
#: Tokens of a turn's marks, at most, and turns that are laid out together.
MARKS, TURNS = 24, 256
START, END = "<|im_start|>", "<|im_end|>\n"
_WINDOWS = ("conv_id long, window int, text string, loss_starts array<int>, loss_ends array<int>, "
            "repeated array<int>, n_tokens long")
_DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def escape(text: str) -> str:
    """Write a text without control strings."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _window(system: list, history: list, new: list) -> dict:
    """Text, loss mask and the places of repeated turns of one window."""
    text, starts, ends = [], [], []
    size, first_new = 0, len(system) + len(history)
    for n, (role, body, _) in enumerate([*system, *history, *new]):
        head, inner = f"{START}{_role(role)}\n", escape(body)
        if role == "assistant" and n >= first_new:
            starts.append(size + len(head))
            ends.append(size + len(head) + len(inner))
        text.append(head + inner + END)
        size += len(text[-1])
    return {"text": "".join(text), "loss_starts": starts, "loss_ends": ends, "repeated": list(range(first_new)),
            "n_tokens": sum(x[2] for x in [*system, *history, *new])}


class _Layout:
    """Cuts one conversation's turns into windows as they arrive."""

    def __init__(self, budget: int, history: int):
        self.budget, self.most = budget, history
        self.system: list = []
        self.history: list = []
        self.turns: list = []
        self.begun = False

    def add(self, turn: tuple[str, str, int]) -> Iterator[dict]:
        self.turns.append(turn)
        if len(self.turns) >= TURNS:
            yield from self.windows(False)

    def windows(self, last: bool) -> Iterator[dict]:
        """Full windows of the turns so far, and with ``last`` the rest."""
        sums = [0, *accumulate(x[2] for x in self.turns)]
        at = 0
        while at < len(self.turns):
            room = self.budget - sum(x[2] for x in [*self.system, *self.history])
            stop = bisect_right(sums, sums[at] + room) - 1
            if stop <= at:
                if self.history:
                    self.history.pop(0)
                    continue
                stop = at + 1
            if stop == len(self.turns) and not last:
                break
            new = self.turns[at:stop]
            yield _window(self.system, self.history, new)
            if not self.begun:
                self.begun, self.system = True, [x for x in new[:1] if x[0] == "system"]
                past = new[len(self.system):]
            else:
                past = [*self.history, *new]
            back = [0, *accumulate(x[2] for x in reversed(past))]
            keep = bisect_right(back, self.most) - 1
            self.history = past[len(past) - keep:]
            at = stop
        self.turns = self.turns[at:]


def _format(tokenizer: str, budget: int, history: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        layout, conv, number = None, None, 0
        kinds = pa.schema([("conv_id", pa.int64()), ("window", pa.int32()), ("text", pa.string()),
                           ("loss_starts", pa.list_(pa.int32())), ("loss_ends", pa.list_(pa.int32())),
                           ("repeated", pa.list_(pa.int32())), ("n_tokens", pa.int64())])

        def put(windows: Iterator[dict]) -> None:
            nonlocal number
            for window in windows:
                rows.append({"conv_id": conv, "window": number} | window)
                number += 1

        for batch in batches:
            for row in batch.to_pylist():
                if layout is None or row["conv_id"] != conv:
                    if layout:
                        put(layout.windows(True))
                    layout, conv, number = _Layout(budget, history), row["conv_id"], 0
                role, text = row["role"] or "", row["text"] or ""
                put(layout.add((role, text, len(encoder(tokenizer).encode([escape(text)])[0]) // 4 + MARKS)))
                if len(rows) >= 500:
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    rows = []
        if layout:
            put(layout.windows(True))
        yield pa.RecordBatch.from_pylist(rows, kinds)
    return run


def chat_windows(turns: DataFrame, tokenizer: str, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of every conversation in ``turns`` (conv_id, turn, role, text), in order of ``window``."""
    return turns.select("conv_id", "turn", "role", "text").repartition("conv_id") \
        .sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_format(tokenizer, budget, history), _WINDOWS)


def parse_window(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a window's turns."""
    found = []
    for part in text.split(START)[1:]:
        role, _, body = part.removesuffix(END).partition("\n")
        found.append((unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(body)))
    return found


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                       ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    out: list[dict] = []
    begun, conv = False, None
    turns = loss = None
    sums = [0, 0, 0]

    def close() -> None:
        out.append({"conv_id": conv, "n_turns": sums[0], "turns_sha256": turns.hexdigest(), "loss_chars": sums[1],
                    "loss_sha256": loss.hexdigest(), "formatted_chars": sums[2]})

    for batch in batches:
        for row in batch.to_pylist():
            if not begun or row["conv_id"] != conv:
                if begun:
                    close()
                begun, conv, turns, loss, sums = True, row["conv_id"], hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            repeated = set(row["repeated"])
            for n, (role, text) in enumerate(parse_window(row["text"])):
                if n not in repeated:
                    turns.update(f"{role}\n{text}\n".encode())
                    sums[0] += 1
            for a, b in zip(row["loss_starts"], row["loss_ends"], strict=True):
                target = unescape(row["text"][a:b])
                loss.update(target.encode())
                sums[1] += len(target)
            sums[2] += len(row["text"])
    if begun:
        close()
    yield pa.RecordBatch.from_pylist(out, kinds)


def window_digests(windows: DataFrame) -> DataFrame:
    """What each conversation says, and what its loss mask covers, read from its windows."""
    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(_digest, _DIGESTS)


def formatted_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Format every conversation, store the windows and give their digests."""
    return window_digests(stored(chat_windows(turns, tokenizer), "chat-windows"))

"""Chat formatting that is proven reversible turn by turn.

Every turn is rendered between markers, and the result is parsed again by the
grammar below. If the parser does not give back the turn, the control strings in
its text are escaped, and the result is parsed once more.

    chat      = turn*
    turn      = "[INST]" text "[/INST]"  |  "<s>" text "</s>"  |  "<<SYS>>" text "<</SYS>>"
              | "<<ROLE:" name ">>" text "<</ROLE>>"
    text      = characters without a control string

The first three forms are user, assistant and system turns; name is any other
role, percent-encoded. An escaped control string has backslashes after its first
character, one more than in the source.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKERS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"), "system": ("<<SYS>>", "<</SYS>>")}
_OTHER = ("<<ROLE:", "<</ROLE>>")
_TAIL = r"(?=s>|/s>|INST\]|/INST\]|<SYS>>|</SYS>>|<ROLE:|</ROLE>>)"
_PLAIN = re.compile(r"[<\[]" + _TAIL)
_ANY = re.compile(r"([<\[])(\\*)" + _TAIL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _TAIL)


def render(role: str, text: str) -> tuple[str, int, int]:
    """One turn between its markers, and where its text starts and ends there."""
    start, end = MARKERS.get(role) or (f"{_OTHER[0]}{quote(role, safe='')}>>", _OTHER[1])
    return start + text + end, len(start), len(start) + len(text)


def parse(chat: str, at: int = 0) -> tuple[str, str, int]:
    """Role and text of the turn that starts at ``at``, and where the next one starts; ValueError if none does."""
    for role, (start, end) in MARKERS.items():
        if chat.startswith(start, at):
            begin = at + len(start)
            break
    else:
        if not chat.startswith(_OTHER[0], at):
            raise ValueError(f"no turn at {at}")
        begin, end = chat.index(">>", at) + 2, _OTHER[1]
        role = unquote(chat[at + len(_OTHER[0]) : begin - 2])
    control = _PLAIN.search(chat, begin)
    if not control or not chat.startswith(end, control.start()):
        raise ValueError(f"the turn at {at} does not end with {end}")
    return role, _ESCAPED.sub(r"\1\2", chat[begin : control.start()]), control.start() + len(end)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A rendered turn from which the parser recovers exactly ``role`` and ``text``."""
    source = text
    for _ in range(2):
        out = render(role, text)
        try:
            if parse(out[0]) == (role, source, len(out[0])):
                return out
        except ValueError:
            pass
        text = _ANY.sub(r"\1\2\\", text)
    raise ValueError(f"a turn of role {role!r} cannot be formatted reversibly")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per turn: conv_id, turn, formatted, loss_start and loss_end.

    The conversation's training text is its formatted turns in order. The loss
    covers loss_start to loss_end of each, which is an assistant's text and
    nothing else. Null roles and texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            done = [format_turn(r or "", t or "") for r, t in zip(b.column("role").to_pylist(), b.column("text").to_pylist())]
            learnt = [r == "assistant" for r in b.column("role").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column("conv_id"), b.column("turn"), pa.array([t for t, *_ in done], pa.string()), pa.array([s if x else 0 for (_, s, _), x in zip(done, learnt)], pa.int64()), pa.array([e if x else 0 for (*_, e), x in zip(done, learnt)], pa.int64())],
                names=["conv_id", "turn", "formatted", "loss_start", "loss_end"],
            )

    kinds = {c: turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}
    return turns.select("conv_id", "turn", "role", "text").mapInArrow(run, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, formatted string, loss_start long, loss_end long")


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read from what :func:`format_conversations` made.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline of each
    turn), loss_chars and loss_sha256 (the text under the loss) and
    formatted_chars. Turns with equal numbers follow each other by their
    formatted text. Conversations stream through their task turn by turn.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            row = [now, turns, said.hexdigest(), learnt, loss.hexdigest(), length]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)

        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        now, turns = None, 0
        for b in batches:
            types = [b.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            for conv, text, start, end in zip(*(b.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if turns and conv != now:
                    yield done()
                if not turns or conv != now:
                    now, turns, learnt, length, said, loss = conv, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                at = 0
                while at < len(text):
                    role, source, at = parse(text, at)
                    said.update(f"{role}\n{source}\n".encode())
                    turns += 1
                under = _ESCAPED.sub(r"\1\2", text[start:end])
                loss.update(under.encode())
                learnt, length = learnt + len(under), length + len(text)
        if turns:
            yield done()

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "formatted")
        .select("conv_id", "formatted", "loss_start", "loss_end")
        .mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    )

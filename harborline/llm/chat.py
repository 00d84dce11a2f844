"""Format conversations as training text and prove that it reads back to the same turns.

A turn is rendered, parsed again and compared with its source.  Where they differ, the
control strings inside the text get a backslash, and the turn is rendered anew.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame

from harborline.llm.arrow import prepare

ROLES = ("system", "user", "assistant", "tool")
#: What marks the start and the end of a turn, with the backslashes that make it ordinary text.
CONTROL = re.compile(r"(\\*)(### |</turn>)")
TURN = re.compile(r"### ([^:\n]*): (.*?)\n</turn>\n", re.DOTALL)

FORMATTED = "conv_id {id}, position long, role string, formatted string, text_start long, text_end long, in_loss boolean"


def _header(role: str) -> str:
    return f"### {role.capitalize() if role in ROLES else 'role ' + quote(role, safe=' ')}: "


def escape(text: str) -> str:
    """One backslash more before each control string, escaped or not."""
    return CONTROL.sub(r"\\\1\2", text)


def unescape(text: str) -> str | None:
    """The text with one backslash less before each control string; None if one has none."""
    if any(not m[1] for m in CONTROL.finditer(text)):
        return None
    return CONTROL.sub(lambda m: m[1][1:] + m[2], text)


def parse_turn(rendered: str) -> tuple[str, str] | None:
    """(role, text) of a rendered turn, or None if it is not exactly one turn."""
    turn = TURN.fullmatch(rendered)
    text = unescape(turn[2]) if turn else None
    if text is None:
        return None
    name = turn[1]
    return (unquote(name[5:]) if name.startswith("role ") else name.lower()), text


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The rendered turn, and where its text starts and ends in it."""
    header, inner = _header(role), text
    for _ in range(2):
        rendered = f"{header}{inner}\n</turn>\n"
        if parse_turn(rendered) == (role, text):
            return rendered, len(header), len(header) + len(inner)
        inner = escape(text)
    raise ValueError(f"a turn of role {role!r} does not read back")


def format_conversations(turns: DataFrame, loss_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per turn of ``conv_id, turn, role, text``, in order inside each conversation.

    ``formatted`` is the turn's part of the conversation's text, which is the parts in the
    order of ``position`` (from 0).  ``text_start`` and ``text_end`` say where its text
    lies, and ``in_loss`` whether it is trained on.  Turns stream through the task in
    order, so a conversation of any length needs the memory of one batch.  A null role or
    text counts as empty, rows of equal turn are ordered by role and text, rows without
    conv_id form one conversation, repeated rows stay, and other columns are not returned.
    """
    prepare(turns)
    id_type = turns.schema["conv_id"].dataType.simpleString()
    ordered = (turns.selectExpr("conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position = object(), 0
        for batch in batches:
            rows = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                current, position = (conv, position + 1) if conv == current else (conv, 0)
                rows.append((position, role, *render_turn(role, text), role in loss_roles))
            position_, roles, formatted, starts, ends, loss = zip(*rows) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(position_, pa.int64()), pa.array(roles, pa.string()),
                 pa.array(formatted, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64()),
                 pa.array(loss, pa.bool_())],
                names=["conv_id", "position", "role", "formatted", "text_start", "text_end", "in_loss"])

    return ordered.mapInArrow(render, FORMATTED.format(id=id_type))


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read from the output of ``format_conversations``.

    Takes the rows as that function leaves them: each conversation whole in a partition
    and in order.  Returns the number of turns, a SHA-256 of all turns, the characters and
    the SHA-256 of the text under the loss mask, and the length of the formatted text.
    """
    id_type = formatted.schema["conv_id"].dataType.simpleString()
    schema = (f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, id_arrow, state = None, None, None

        def result(rows: list) -> pa.RecordBatch:
            columns = list(zip(*rows))
            types = [id_arrow, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        def done() -> tuple:
            count, turns, loss_chars, loss, chars = state
            return conv, count, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        for batch in batches:
            id_arrow, rows = batch.column("conv_id").type, []
            names = ("conv_id", "position", "formatted", "text_start", "text_end", "in_loss")
            for own, position, text, start, end, in_loss in zip(*(batch.column(c).to_pylist() for c in names)):
                if position == 0:
                    if state:
                        rows.append(done())
                    conv, state = own, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turn = parse_turn(text)
                if turn is None:
                    raise ValueError(f"conversation {own}: the text at turn {position} is not one turn")
                state[0] += 1
                state[1].update(f"{turn[0]}\n{turn[1]}\n".encode(errors="surrogatepass"))
                if in_loss:
                    trained = unescape(text[start:end])
                    state[2] += len(trained)
                    state[3].update(trained.encode(errors="surrogatepass"))
                state[4] += len(text)
            if rows:
                yield result(rows)
        if state:
            yield result([done()])

    return formatted.mapInArrow(read, schema)

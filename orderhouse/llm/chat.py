"""Format conversations for training with any chat template.

A template is a function from a list of turns to a string; nothing else is
known about it.  The turns are rendered one more at a time.  What a longer
rendering adds to the one before is the new turn's part of the text, and
rendering the turn with two different probes in place of its text shows where
inside that part the text lies.  If a rendering does not begin with the one
before, the template rewrites history, and the turn is marked.
"""

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.common import running_total

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

MARKS = {
    "system": ("<<SYS>>\n", "\n<</SYS>>\n"),
    "user": ("<s>[INST] ", " [/INST]"),
    "assistant": (" ", " </s>"),
}
# Any other role is written out.
ROLE, SAYS, END_ROLE = "<<ROLE>>", "<<SAYS>>", "<</ROLE>>"
# What follows the first character of each control string.
_REST = r"(?=\\*(?:s>|/s>|/?INST\]|</?SYS>>|</?ROLE>>|<SAYS>>))"
_ESCAPE = re.compile(r"([<\[])" + _REST)
_UNESCAPE = re.compile(r"([<\[])\\" + _REST)
_TURN = re.compile(
    r"<s>\[INST\] (?P<user>.*?) \[/INST\]|<<SYS>>\n(?P<system>.*?)\n<</SYS>>\n"
    r"|<<ROLE>>(?P<role>.*?)<<SAYS>>(?P<other>.*?)<</ROLE>>| (?P<assistant>.*?) </s>",
    re.DOTALL,
)

# Conversations whose template only appends are rendered in blocks of this many turns.
BLOCK_TURNS = 64
PROBES = ("\x01", "\x02")
FORMATTED = "formatted string, loss_start int, loss_stop int, rewritten boolean"


def escape(text: str) -> str:
    """Break up control strings with a backslash behind their first character."""
    return _ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


def instruction_template(turns: list[Turn]) -> str:
    """Turns marked with ``[INST]`` and ``</s>``; control strings inside a text are escaped."""
    parts = []
    for role, text in turns:
        before, after = MARKS.get(role) or (ROLE + escape(role) + SAYS, END_ROLE)
        parts.append(before + escape(text) + after)
    return "".join(parts)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``instruction_template`` has written."""
    turns = []
    for match in _TURN.finditer(formatted):
        if match["role"] is not None:
            turns.append((unescape(match["role"]), unescape(match["other"])))
        else:
            turns += [(role, unescape(match[role])) for role in MARKS if match[role] is not None]
    return turns


def render_incrementally(template: Template, turns: list[Turn], known: int = 0) -> Iterator[tuple[str, int, int, bool]]:
    """For each turn after the first ``known``: its part of the output, where its text lies in it, and whether it rewrites."""
    before = template(turns[:known])
    for i in range(known, len(turns)):
        after = template(turns[: i + 1])
        rewrites = not after.startswith(before)
        begin = len(os.path.commonprefix([before, after])) if rewrites else len(before)
        one, two = (template([*turns[:i], (turns[i][0], probe)]) for probe in PROBES)
        start = len(os.path.commonprefix([one, two]))
        tail = len(os.path.commonprefix([one[::-1], two[::-1]]))
        yield after[begin:], max(0, start - begin), max(0, len(after) - tail - begin), rewrites
        before = after


def format_conversations(
    turns: DataFrame,
    template: Template = instruction_template,
    trained_role: str = "assistant",
    context: int | None = None,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per turn: the conversation's id, ``position`` and the turn's part of the formatted text.

    The parts in order of ``position`` make up the formatted conversation.
    ``loss_start`` and ``loss_stop`` delimit the text to train on inside
    ``formatted``; both are null for roles other than ``trained_role``.
    ``rewritten`` marks turns at which the template changed what it had
    written before, so that the parts don't add up.

    Turns are ordered by number, null last, then role and text; repeated turns
    each count.  A null role or text is taken as empty, and turns without a
    conversation id form one conversation.

    Each turn is rendered behind all turns before it, which takes time with the
    square of a conversation's length.  A number as ``context`` declares that
    the template only appends and looks back that many turns at most; then a
    conversation is rendered in blocks, each behind the last ``context`` turns
    of the block before.
    """
    order = [F.col("turn").asc_nulls_last(), "role", "text"]
    rows = turns.select(
        F.col(conversation_col).alias("conversation"),
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col(turn_col) / 1024), F.lit(1 << 60)).alias("turns"),
        F.lit(1).alias("one"),
    )
    placed = running_total(rows, ["conversation"], "turns", order, "one", "position")
    if context is None:
        blocks = F.lit(0).cast("long")
    else:
        block = F.floor(F.col("position") / BLOCK_TURNS)
        is_context = F.col("position") % BLOCK_TURNS >= BLOCK_TURNS - context
        blocks = F.explode(F.when(is_context, F.array(block, block + 1)).otherwise(F.array(block)))
    sorted_blocks = (
        placed.select("conversation", "position", "role", "text", blocks.alias("block"))
        .repartition("conversation", "block")
        .sortWithinPartitions("conversation", "block", "position")
    )
    columns = ["conversation", "position", "formatted", "loss_start", "loss_stop", "rewritten"]

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["conversation", "block", "position", "role", "text"]
        rows = chain.from_iterable(zip(*(batch[name].tolist() for name in names)) for batch in batches)
        parts = chain.from_iterable(map(render_block, (list(group) for _, group in groupby(rows, lambda row: str(row[:2])))))
        while chunk := list(islice(parts, 4096)):
            frame = pd.DataFrame(chunk, columns=columns)
            yield frame.astype({"loss_start": "Int32", "loss_stop": "Int32"})

    def render_block(rows: list[tuple]) -> Iterator[tuple]:
        known = sum(row[2] < row[1] * BLOCK_TURNS for row in rows)
        parts = render_incrementally(template, [row[3:] for row in rows], known)
        for (conversation, _, position, role, _), (part, start, stop, rewrites) in zip(rows[known:], parts):
            span = (start, stop) if role == trained_role else (None, None)
            yield conversation, position, part, *span, rewrites

    kind = placed.schema["conversation"].dataType.simpleString()
    formatted = sorted_blocks.mapInPandas(render, f"conversation {kind}, position long, {FORMATTED}")
    return formatted.withColumnRenamed("conversation", conversation_col)

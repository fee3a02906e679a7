"""Conversations formatted for training, with a mask of the text to learn from.

A template is a black box: a function from ``(role, text)`` turns to a string.
It renders one more turn at a time.  What is new in an output, compared with
the one before, is that turn's span; a turn that changes what stood there
before reveals a template that rewrites history.  Where a turn's text lies in
its span is found by rendering it with two other texts: what both outputs share
at the start and at the end is the template's own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwise.session import bounded_broadcast

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

# Conversations are split where turn numbers reach a multiple of this.
BLOCK_TURNS = 256
# Turns that a template is shown at least before the one to render.
CONTEXT_TURNS = 16

START, END = "<|im_start|>", "<|im_end|>"
MARKED_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.S)


def escape(text: str) -> str:
    """``text`` without ``<|``, which begins every mark of ``mark_turns``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def mark_turns(turns: list[Turn]) -> str:
    """A template with a mark before and after each turn.  Texts may hold
    anything, marks too; ``read_turns`` gives them back unchanged."""
    return "".join(f"{START}{escape(role.replace('%', '%25').replace(chr(10), '%0A'))}\n{escape(text)}{END}\n" for role, text in turns)


def read_turns(formatted: str) -> Iterator[Turn]:
    for role, text in MARKED_TURN.findall(formatted):
        yield unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text)


def shared_start(a: str, b: str) -> int:
    """How many characters ``a`` and ``b`` begin with in common."""
    same, differs = 0, min(len(a), len(b)) + 1
    while differs - same > 1:
        middle = (same + differs) // 2
        same, differs = (middle, differs) if a[same:middle] == b[same:middle] else (same, middle)
    return same


@dataclass
class Rendering:
    """A conversation as it grows by one turn after the other.

    ``spans`` has ``[start, end, trained]`` of each turn's text in the output.
    A text that a later turn changed is no longer trained on.
    """

    template: Template
    trained_roles: frozenset[str]
    turns: list[Turn] = field(default_factory=list)
    done: list[str] = field(default_factory=list)
    spans: list[list] = field(default_factory=list)
    rewrites: int = 0
    output: str = ""
    known: int = 0  # characters of the output that belong to turns given as context
    before: int = 0  # characters in ``done``

    def start_after(self, turns: list[Turn]) -> None:
        """Go on as if after ``turns``, whose output is not wanted again."""
        self.turns, self.output = turns, self.template(turns) if turns else ""
        self.known = len(self.output)

    def add(self, role: str, text: str) -> None:
        if len(self.turns) >= 2 * CONTEXT_TURNS:
            self.done.append(self.output[self.known :])
            self.before += len(self.done[-1])
            self.start_after(self.turns[-CONTEXT_TURNS:])
        output = self.template([*self.turns, (role, text)])
        one, other = (self.template([*self.turns, (role, probe)]) for probe in "01")
        head, tail = shared_start(one, other), shared_start(one[::-1], other[::-1])
        shift = self.before - self.known
        if not output.startswith(self.output):
            self.rewrites += 1
            changed = shift + shared_start(output, self.output)
            for span in self.spans:
                span[2] &= span[1] <= changed
        self.spans.append([shift + head, shift + len(output) - tail, role in self.trained_roles])
        self.turns.append((role, text))
        self.output = output

    def take(self) -> tuple[str, list[list], int]:
        """What was rendered so far; later turns start a new output."""
        taken = "".join([*self.done, self.output[self.known :]]), self.spans, self.rewrites
        self.done, self.spans, self.rewrites, self.before = [], [], 0, 0
        self.start_after(self.turns[-CONTEXT_TURNS:])
        return taken


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, block, context, turn, role, text``: blocks of each
    conversation's turns, each preceded by the last turn of the block before."""
    rows = turns.select(
        turns["conv_id"],
        F.coalesce(F.floor(turns["turn"] / BLOCK_TURNS), F.lit(-1)).cast("long").alias("block"),
        turns["turn"].alias("turn"),
        F.coalesce(turns["role"], F.lit("")).alias("role"),
        F.coalesce(turns["text"], F.lit("")).alias("text"),
    )
    # Few conversations have more than one block; only their texts are compared.
    spread = rows.groupBy("conv_id").agg(F.min("block").alias("first"), F.max("block").alias("last")).where("first < last")
    lasts = rows.join(bounded_broadcast(spread.select("conv_id")), "conv_id").groupBy("conv_id", "block").agg(F.max(F.struct("turn", "role", "text")).alias("last"))
    following = F.lead("block").over(Window.partitionBy("conv_id").orderBy("block"))
    context = lasts.withColumn("block", following).where("block is not null").select("conv_id", "block", F.lit(True).alias("context"), "last.*")
    return rows.withColumn("context", F.lit(False)).unionByName(context)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for first in range(0, len(batch), 1000):
            part = batch.slice(first, 1000)
            yield from zip(*(column.to_pylist() for column in part.columns))


def format_conversations(turns: DataFrame, template: Template = mark_turns, trained_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """``conv_id, block, part, formatted, turns, rewrites``: every conversation
    of ``turns(conv_id, turn, role, text)`` as ``template`` renders it.

    ``turns`` has ``start, end, trained`` of each turn's text in ``formatted``,
    in characters; texts of ``trained_roles`` are trained on, unless a later
    turn changed them.  ``rewrites`` counts the turns that did.

    Turns stand in order of their number, those without one first; of equal
    numbers in order of role and text, and repeated rows all stay.  Null roles
    and texts are empty.  A conversation is one row; only those with turn
    numbers over 255 are split into several, by ``block`` and ``part``, which
    joined in this order are the whole.  There a template is shown only some of
    the turns before, and one that changes still earlier turns is not found out.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    trained = frozenset(trained_roles)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conversation, block), rows in groupby(rows_of(batches), key=lambda row: row[:2]):
            rendering, part = Rendering(template, trained), 0
            while some := list(islice(rows, BLOCK_TURNS)):
                rendering.start_after([row[4:] for row in some if row[2]] or rendering.turns)
                for row in some:
                    if not row[2]:
                        rendering.add(*row[4:])
                formatted, spans, rewrites = rendering.take()
                found = [dict(zip(("start", "end", "trained"), span)) for span in spans]
                yield pa.RecordBatch.from_pylist([{"conv_id": conversation, "block": block, "part": part, "formatted": formatted, "turns": found, "rewrites": rewrites}], schema)
                part += 1

    rows = ordered_turns(turns).select("conv_id", "block", "context", "turn", "role", "text")
    schema = pa.schema(
        [
            ("conv_id", arrow_type(rows, "conv_id")),
            ("block", pa.int64()),
            ("part", pa.int32()),
            ("formatted", pa.string()),
            ("turns", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("trained", pa.bool_())]))),
            ("rewrites", pa.int32()),
        ]
    )
    dealt = rows.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", F.desc("context"), "turn", "role", "text")
    return dealt.mapInArrow(render, f"conv_id {kind}, block long, part int, formatted string, turns array<struct<start: long, end: long, trained: boolean>>, rewrites int")


def arrow_type(df: DataFrame, name: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(df.schema[name].dataType)


def read_back(formatted: DataFrame) -> DataFrame:
    """``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars`` of conversations that ``mark_turns`` formatted.

    Turns are read from the marks and texts to learn from by their places, both
    without escapes, so that two corpora, or a corpus and its source, can be
    compared.  ``turns_sha256`` is the digest of every turn's role, a line
    break, its text and a line break.  A digest needs a conversation's parts in
    order, so one task reads them, but one after the other.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    conv_type = arrow_type(formatted, "conv_id")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, parts in groupby(rows_of(batches), key=lambda row: row[0]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for _, _, _, text, spans in parts:
                chars += len(text)
                for role, said in read_turns(text):
                    n_turns += 1
                    turns.update(f"{role}\n{said}\n".encode())
                for span in spans:
                    if span["trained"]:
                        learnt = unescape(text[span["start"] : span["end"]])
                        loss_chars += len(learnt)
                        loss.update(learnt.encode())
            values = [conversation], [n_turns], [turns.hexdigest()], [loss_chars], [loss.hexdigest()], [chars]
            types = conv_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    rows = formatted.select("conv_id", "block", "part", "formatted", "turns").repartition("conv_id").sortWithinPartitions("conv_id", "block", "part")
    return rows.mapInArrow(digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

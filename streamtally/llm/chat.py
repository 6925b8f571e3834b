"""Format conversations of typed content parts as text for training.

A turn's content is a list of parts: text, image, audio or document.  A
visitor flattens them in order; what is not text leaves a numbered placeholder
and a record of what it refers to and how many tokens it will take once
expanded.  A conversation becomes

    <|turn|>role<|text|>content<|end|>

for each turn.  ``<|`` starts every control string and cannot occur in
formatted roles or texts: there it is written ``<\\|``, and ``\\`` is doubled,
so the original is read back exactly.  A ``<`` that ends a part gets its
backslash too, as the next part may go on with ``|``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
FORMATTED = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)
PLACEHOLDER = re.compile(r"<\|(image|audio|document):(\d+)\|>")
# The start of a control string, or what could become one.
OPENING = re.compile(r"<(?=\||\Z)")
ESCAPED = re.compile(r"\\(.?)", re.S)

PART = "struct<type:string,text:string,reference:string,size:long>"
ATTACHMENT = "struct<number:long,type:string,reference:string,tokens:long>"


def escape(text: str) -> str:
    return OPENING.sub(r"<\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


class PartVisitor:
    """Flattens the parts of one turn; a method for each type of part.

    ``size`` is an image's pixels, an audio clip's milliseconds or a
    document's pages.  A part of unknown type is visited as text.
    """

    def __init__(self):
        self.out: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type']}", self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        self.out.append(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        # 85 for the whole image and 170 for each tile of 512 x 512 pixels.
        self._attach(part, 85 + 170 * -(-(part["size"] or 1) // (512 * 512)))

    def visit_audio(self, part: dict) -> None:
        # 25 for each second.
        self._attach(part, -(-(part["size"] or 1) // 40))

    def visit_document(self, part: dict) -> None:
        # 800 for each page.
        self._attach(part, 800 * (part["size"] or 1))

    def _attach(self, part: dict, tokens: int) -> None:
        self.out.append(f"<|{part['type']}:{len(self.attachments)}|>")
        self.attachments.append({"number": len(self.attachments), "type": part["type"],
                                 "reference": part["reference"], "tokens": tokens})


def _in_batches(work: Callable[[dict], dict], arrow: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([work(row) for row in batch.to_pylist()], schema=arrow)
    return run


def _format(turn: dict) -> dict:
    visitor = PartVisitor()
    for part in turn["parts"] or []:
        if part is not None:
            visitor.visit(part)
    content = "".join(visitor.out)
    head = f"{TURN}{escape(turn['role'] or '')}{TEXT}"
    return {"conversation": turn["conversation"], "turn": turn["turn"], "formatted": f"{head}{content}{END}",
            "loss_start": len(head), "loss_end": len(head) + len(content) * (turn["role"] == "assistant"),
            "attachments": visitor.attachments}


def format_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 parts: str = "parts") -> DataFrame:
    """One formatted segment per turn; a conversation is its segments in order.

    ``parts`` is an array of :data:`PART`.  Returns ``conversation, turn,
    formatted, loss_start, loss_end`` (the segment's range that is trained on:
    what an assistant says, else empty) and ``attachments``.  Null roles,
    texts and part lists are empty.
    """
    schema = ("conversation long, turn long, formatted string, loss_start long, loss_end long,"
              f" attachments array<{ATTACHMENT}>")
    attachment = pa.struct([("number", pa.int64()), ("type", pa.string()), ("reference", pa.string()),
                            ("tokens", pa.int64())])
    arrow = pa.schema([("conversation", pa.int64()), ("turn", pa.int64()), ("formatted", pa.string()),
                       ("loss_start", pa.int64()), ("loss_end", pa.int64()), ("attachments", pa.list_(attachment))])
    return turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        F.col(role).alias("role"), F.col(parts).cast(f"array<{PART}>").alias("parts")
                        ).mapInArrow(_in_batches(_format, arrow), schema)


def text_parts(text: str):
    """A plain text column as a list of one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), F.col(text).alias("text"),
                            F.lit(None).cast("string").alias("reference"), F.lit(None).cast("long").alias("size")))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts read back from formatted turns; placeholders stay as they are."""
    return [(unescape(role), unescape(text)) for role, text in FORMATTED.findall(formatted)]


class _Digest:
    """What is read back from one conversation, a segment at a time."""

    def __init__(self, conversation: int | None):
        self.conversation = conversation
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, start: int, end: int) -> None:
        for role, text in read_turns(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        trained = unescape(formatted[start:end])
        self.loss.update(trained.encode())
        self.loss_chars += len(trained)
        self.formatted_chars += len(formatted)

    def row(self) -> tuple:
        return (self.conversation, self.n_turns, self.turns.hexdigest(), self.loss_chars,
                self.loss.hexdigest(), self.formatted_chars)


def read_back(segments: DataFrame) -> DataFrame:
    """Check figures of every conversation, read back from its formatted turns.

    Returns ``conv_id, n_turns, turns_sha256`` (of role, line feed, text, line
    feed for each turn), ``loss_chars, loss_sha256`` (of the text trained on)
    and ``formatted_chars``.  A conversation's segments arrive sorted and are
    read one after the other, so even a very long one is never held whole.
    Turns of equal number are ordered by their formatted text; null numbers
    come first; rows with a null id are one conversation.
    """
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
              " formatted_chars long")
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = [column.split()[0] for column in schema.split(",")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

        for batch in batches:
            for conversation, formatted, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current.conversation != conversation:
                    if current is not None:
                        done.append(current.row())
                    current = _Digest(conversation)
                current.add(formatted, start, end)
            yield batch_of(done)
            done = []
        if current is not None:
            yield batch_of([current.row()])

    return (segments.select("conversation", "turn", "formatted", "loss_start", "loss_end")
            .repartition("conversation").sortWithinPartitions("conversation", "turn", "formatted")
            .select("conversation", "formatted", "loss_start", "loss_end").mapInArrow(read, schema))

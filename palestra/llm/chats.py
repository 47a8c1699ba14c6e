"""Chat formatting: turns of typed parts become one text with placeholders, ready to be cut into tokens.

A turn holds parts in order: text, images, audio and documents.  A visitor goes through them and writes text as it is and a placeholder for
everything else.  Each placeholder is recorded with what it stands for and the number of tokens that take its place in training.
A mask of spans says which text a model learns to write.

Control strings have the form ``<|name|>``.  Where a text itself holds ``<|``, another bar is put in, so that no text can
end a turn or begin one, and reading the format back gives every text unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import groupby, islice
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(TEXT)}(.*){re.escape(END)}", re.DOTALL)
PART = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
SPAN = "struct<start:int,end:int>"
ATTACHMENT = "struct<kind:string,uri:string,at:int,tokens:bigint>"


def escaped(text: str) -> str:
    return re.sub(r"<(?=\|)", "<|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\|(?=\|)", "<", text)


@dataclass(frozen=True)
class TokenSizes:
    """How many tokens take the place of a placeholder: one for each square of ``patch`` pixels, and so many a second or page."""

    patch: int = 28
    second: float = 25
    page: int = 1024


@dataclass
class Formatter:
    """Visits the parts of one turn."""

    sizes: TokenSizes
    learned: bool
    text: str = ""
    spans: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        {"image": self.image, "audio": self.audio, "document": self.document}.get(part["kind"], self.words)(part)

    def words(self, part: dict) -> None:
        start, text = len(self.text), escaped(part["text"] or "")
        self.text += "|" + text if self.text.endswith("<") and text.startswith("|") else text
        if self.learned and len(self.text) > start:
            self.spans.append({"start": start, "end": len(self.text)})

    def image(self, part: dict) -> None:
        self._attach(part, ceil((part["width"] or 0) / self.sizes.patch) * ceil((part["height"] or 0) / self.sizes.patch))

    def audio(self, part: dict) -> None:
        self._attach(part, ceil((part["seconds"] or 0) * self.sizes.second))

    def document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * self.sizes.page)

    def _attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": part["kind"], "uri": part["uri"], "at": len(self.text), "tokens": max(1, tokens)})
        self.text += f"<|{part['kind']}|>"


def text_parts(text: Column) -> Column:
    """A turn that is one text, as parts."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"))).cast("array<struct<kind:string,text:string>>")


def format_turns(turns: DataFrame, learn: tuple[str, ...] = ("assistant",), sizes: TokenSizes = TokenSizes()) -> DataFrame:
    """``conv_id``, ``turn``, ``formatted``, ``learned``, ``attachments`` and ``n_tokens`` of every turn; a conversation's turns follow each other without a gap.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts``, an array of structs with any fields of ``PART``; other columns are left out.
    ``learned`` are the spans of ``formatted``, in characters, that roles in ``learn`` have written.  ``attachments`` name the placeholders in order, each
    with its place and its tokens, which ``n_tokens`` sums up.  A missing role, text or list of parts is empty, a part without a known kind
    counts as text, and an attachment without a size takes one token.  Repeated turns stay.
    """
    fields = {f.split(":")[0]: f.split(":")[1] for f in PART[7:-1].split(",")}
    given = {f.name for f in turns.schema["parts"].dataType.elementType.fields}
    whole = F.transform("parts", lambda p: F.struct(*[(p[f] if f in given else F.lit(None)).cast(t).alias(f) for f, t in fields.items()]))
    conv, turn = (turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for role, parts in zip(batch["role"].to_pylist(), batch["parts"].to_pylist()):
                one = Formatter(sizes, role in learn, f"{START}{escaped(role or '')}{TEXT}")
                for part in parts or ():
                    if part is not None:
                        one.visit(part)
                out.append({"formatted": one.text + END, "learned": one.spans, "attachments": one.attachments, "n_tokens": sum(a["tokens"] for a in one.attachments)})
            made = pa.RecordBatch.from_pylist(out, RESULT)
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["turn"], *made.columns], names=["conv_id", "turn", *RESULT.names])

    schema = f"conv_id {conv}, turn {turn}, formatted string, learned array<{SPAN}>, attachments array<{ATTACHMENT}>, n_tokens bigint"
    return turns.select("conv_id", "turn", "role", whole.alias("parts")).mapInArrow(formatted, schema)


RESULT = pa.schema({
    "formatted": pa.string(),
    "learned": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    "attachments": pa.list_(pa.struct({"kind": pa.string(), "uri": pa.string(), "at": pa.int32(), "tokens": pa.int64()})),
    "n_tokens": pa.int64(),
})


def read_turn(formatted: str) -> tuple[str, str]:
    """The role and the text of a formatted turn; placeholders of attachments stay in the text."""
    role, text = TURN.fullmatch(formatted).groups()
    return unescaped(role), unescaped(text)


def _checksums(turns: Iterator[dict]) -> tuple[int, str, int, str, int]:
    """What ``conversation_checksums`` returns for the ``turns`` of one conversation."""
    of_turns, of_learned, count, chars, size = sha256(), sha256(), 0, 0, 0
    for row in turns:
        role, text = read_turn(row["formatted"])
        learned = unescaped("".join(row["formatted"][s["start"] : s["end"]] for s in row["learned"]))
        of_turns.update(f"{role}\n{text}\n".encode())
        of_learned.update(learned.encode())
        count, chars, size = count + 1, chars + len(learned), size + len(row["formatted"])
    return count, of_turns.hexdigest(), chars, of_learned.hexdigest(), size


def conversation_checksums(turns: DataFrame) -> DataFrame:
    """Counts and checksums of each conversation, read back from its formatted ``turns``, to compare a stored set with its source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text and line feed of each turn), ``loss_chars`` and ``loss_sha256`` (the learned text)
    and ``formatted_chars``.  A checksum needs the turns in order, so one task reads each conversation, but as a stream that it never holds whole.
    """
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    ordered = turns.select("conv_id", "turn", "formatted", "learned").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        found = ((conv, *_checksums(own)) for conv, own in groupby(rows, itemgetter("conv_id")))
        while some := list(islice(found, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some)], names=[f.split()[0] for f in schema.split(", ")])

    return ordered.mapInArrow(summed, schema)

"""Formatting conversations of differing layouts for training.

Records come as JSON in whatever layout their source uses. The set of a record's nested field
paths, hashed, is its fingerprint; each fingerprint selects one declarative mapping that says
where the turns are. All layouts so become the same rows of role and text.

A template then writes each turn between control strings. Control strings inside a text are
broken up reversibly, so only the template's own ones mark turns. Every turn is formatted by
itself: the segments of a conversation, in order, are its training text, and no conversation
has to fit into memory.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns: `parts` are (role, path) of fields that are one turn
    each; `items` is the path of a list of messages ("" if the record is one message), whose
    fields `role` and `text` are named. Fields in `optional` may be missing. Layouts with
    `other_roles` name the speakers in their own way."""

    name: str
    parts: tuple[tuple[str, str], ...] = ()
    items: str | None = None
    role: str = ""
    text: str = ""
    optional: frozenset[str] = frozenset()
    other_roles: bool = False

    def needs(self) -> set[str]:
        if self.items is None:
            return {path for _, path in self.parts} - self.optional
        at = f"{self.items}[]." if self.items else ""
        return {at + self.role, at + self.text}

    def turns(self, record: dict) -> Iterator[tuple[str, str]]:
        if self.items is None:
            for role, path in self.parts:
                if path not in self.optional or record.get(path):
                    yield role, plain_text(record.get(path))
        else:
            for item in (record[self.items] or []) if self.items else [record]:
                # A bare text among the messages is a turn of nobody in particular.
                item = item if isinstance(item, dict) else {self.text: item}
                role = plain_text(item.get(self.role))
                yield ROLE_NAMES.get(role, role) if self.other_roles else role, plain_text(item.get(self.text))


def plain_text(value: object) -> str:
    """A message's content as text. Parts of a list follow each other, an object with a text stands
    for that text, and anything else, such as a number or an image's address, is its JSON."""
    if isinstance(value, list):
        return "".join(map(plain_text, value))
    if isinstance(value, dict) and isinstance(value.get("text"), str):
        return value["text"]
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


# Speakers of layouts with other names for them.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

LAYOUTS = (
    Layout("messages", items="messages", role="role", text="content"),
    Layout("shared conversations", items="conversations", role="from", text="value", other_roles=True),
    Layout("single message", items="", role="role", text="text"),
    Layout("instruction", (("system", "instruction"), ("user", "input"), ("assistant", "output")), optional=frozenset({"input"})),
    Layout("prompt and completion", (("user", "prompt"), ("assistant", "completion"))),
    Layout("prompt and response", (("user", "prompt"), ("assistant", "response"))),
    Layout("question and answer", (("user", "question"), ("assistant", "answer"))),
)


def field_paths(value: object, at: str = "") -> set[str]:
    """Paths of the fields of a parsed record; the items of a list share one path."""
    if isinstance(value, dict):
        below = {p for k, v in value.items() for p in field_paths(v, f"{at}.{k}" if at else k)}
        return below | ({at} if at else set())
    if isinstance(value, list):
        return {at}.union(*(field_paths(v, at + "[]") for v in value))
    return {at} if at else set()


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha1("\n".join(sorted(paths)).encode()).hexdigest()


def read_turns(records: DataFrame) -> DataFrame:
    """(conv_id, turn, part, role, text, layout): the turns of `records` (conv_id, turn,
    record), where `record` is a JSON object and `turn` its place in the conversation.

    Null roles and texts are empty. A record that is null, no object, or of no known layout
    gives one row with the record as text and a null layout. Repeated rows repeat their turns.
    """
    kinds = [records.schema[c].dataType.simpleString() for c in ("conv_id", "turn")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        selected: dict[str, Layout | None] = {}
        for batch in batches:
            out = []
            for i, source in enumerate(batch.column("record").to_pylist()):
                try:
                    record = json.loads(source or "")
                except ValueError:
                    record = None
                paths = field_paths(record)
                print_ = fingerprint(paths)
                if print_ not in selected:
                    selected[print_] = next((x for x in LAYOUTS if isinstance(record, dict) and x.needs() <= paths), None)
                layout = selected[print_]
                turns = layout.turns(record) if layout else [(None, source)]
                out += [(i, part, role, text, layout and layout.name) for part, (role, text) in enumerate(turns)]
            if out:
                row, part, role, text, name = zip(*out, strict=True)
                ids = [batch.column(c).take(pa.array(row)) for c in ("conv_id", "turn")]
                yield pa.RecordBatch.from_arrays(
                    [*ids, pa.array(part, pa.int32()), *(pa.array(x, pa.string()) for x in (role, text, name))],
                    ["conv_id", "turn", "part", "role", "text", "layout"],
                )

    schema = f"conv_id {kinds[0]}, turn {kinds[1]}, part int, role string, text string, layout string"
    return records.select("conv_id", "turn", "record").mapInArrow(run, schema)


def unread_records(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, record) of the records that no layout fits, which `format_turns` leaves out."""
    return turns.where("layout IS NULL").select("conv_id", "turn", F.col("text").alias("record"))


# The template's control strings, and others that trainers and tokenizers act on.
START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
CONTROL = (START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = re.compile("|".join(map(re.escape, CONTROL)))
_ESCAPED = re.compile(r"\\(\\?)")


def escape(text: str) -> str:
    """Doubles backslashes and puts one after the first character of each control string."""
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, int | None, int | None]:
    """A turn's segment, and the range of its characters that count for the loss: the text of
    an assistant, without control strings."""
    head = f"{START}{escape(role)}{MIDDLE}"
    body = escape(text)
    span = (len(head), len(head) + len(body)) if role == "assistant" else (None, None)
    return f"{head}{body}{END}\n", *span


def format_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, part, segment, loss_start, loss_end) of turns in a known layout. Null
    roles and texts are empty."""
    kinds = [turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [format_turn(r or "", t or "") for r, t in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True)]
            if made:
                segment, start, end = zip(*made, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:3], pa.array(segment), pa.array(start, pa.int64()), pa.array(end, pa.int64())],
                    ["conv_id", "turn", "part", "segment", "loss_start", "loss_end"],
                )

    known = turns.where("layout IS NOT NULL").select("conv_id", "turn", "part", "role", "text")
    return known.mapInArrow(run, f"conv_id {kinds[0]}, turn {kinds[1]}, part int, segment string, loss_start long, loss_end long")


def parse_segment(segment: str) -> tuple[str, str]:
    """Role and text of a segment."""
    role, _, text = segment.removeprefix(START).removesuffix(f"{END}\n").partition(MIDDLE)
    return unescape(role), unescape(text)


DIGESTS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from its segments: its turns, the digest of their
    roles and texts, the characters under the loss mask and their digest, and the length of
    the formatted text.

    Turns are taken in order of turn and part; repeated ones in order of their segments. A
    task keeps only the running digests of the conversation it is reading, however long.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", *(c.split()[0] for c in DIGESTS.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: list | None = None

        def row() -> tuple:
            conv_id, n, turns, chars, loss, length = current
            return conv_id, n, turns.hexdigest(), chars, loss.hexdigest(), length

        for batch in batches:
            done = []
            for conv_id, segment, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or current[0] != conv_id:
                    if current:
                        done.append(row())
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = parse_segment(segment)
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                if start is not None:
                    learnt = unescape(segment[start:end])
                    current[3] += len(learnt)
                    current[4].update(learnt.encode("utf-8", "surrogatepass"))
                current[5] += len(segment)
            if done:
                yield _rows(done, batch.schema.field("conv_id").type, names)
        if current:
            yield _rows([row()], batch.schema.field("conv_id").type, names)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part", "segment")
    return ordered.select("conv_id", "segment", "loss_start", "loss_end").mapInArrow(run, f"conv_id {kind}, {DIGESTS}")


def _rows(rows: list[tuple], id_type: pa.DataType, names: list[str]) -> pa.RecordBatch:
    first, *rest = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(first, id_type), *map(pa.array, rest)], names)

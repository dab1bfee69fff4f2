"""Conversations as training text: a state machine over roles checks the order of turns and emits segments.

A declarative template names what stands around each turn, which role may follow
which, and whose texts the model learns. Marks of this and other common templates
inside texts are broken by a backslash and can be restored exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType


@dataclass(frozen=True)
class Template:
    """``follows`` maps a role to those that may come next; the empty role stands for the start."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    marks: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def _mark(self, escaped: str) -> re.Pattern:
        firsts = re.escape("".join(sorted({m[0] for m in self.marks})))
        rests = "|".join(re.escape(m[1:]) for m in self.marks)
        return re.compile(rf"([{firsts}]){escaped}(\\*)(?={rests})")

    def escape(self, text: str) -> str:
        """``text`` with one more backslash behind the first character of each mark."""
        return self._mark("").sub(r"\1\\\2", text)

    def restore(self, text: str) -> str:
        return self._mark(r"\\").sub(r"\1\2", text)

    def allows(self, before: str, role: str) -> bool:
        return role in self.follows.get(before, ())


SEGMENTS = [StructField("turn_number", LongType()), StructField("segment", IntegerType()), StructField("text", StringType()),
            StructField("loss", BooleanType()), StructField("in_order", BooleanType())]


def format_conversations(df: DataFrame, template: Template | None = None) -> DataFrame:
    """Three segments for each row (conv_id, turn, role, text): the mark and role, the text, the end mark.

    Rows stay in order of conversation and turn within a partition. ``loss`` marks
    texts to learn; ``in_order`` tells whether the role may follow the one before.
    Turns out of order are formatted all the same. Rows of one turn number are taken
    by role and text; NULL roles and texts count as empty, and NULL ids as one
    conversation. A task streams through its rows and holds one batch at a time.
    """
    template = template or Template()
    rows = df.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = StructType([rows.schema["conv_id"], *SEGMENTS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, number = object(), "", 0
        for batch in batches:
            out = []
            for conv, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3)), strict=True):
                if conv != now:
                    now, state, number = conv, "", 0
                valid = template.allows(state, role)
                name = template.escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
                out.append((conv, number, 0, template.turn_start + name + template.role_end, False, valid))
                out.append((conv, number, 1, template.escape(text), role in template.learned, valid))
                out.append((conv, number, 2, template.turn_end, False, valid))
                state, number = role, number + 1
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds(batch), strict=True)], names=schema.names
                )

    def kinds(batch: pa.RecordBatch) -> list[pa.DataType]:
        return [batch.schema.types[0], pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.bool_()]

    return rows.mapInArrow(run, schema)


def conversation_digests(segments: DataFrame, template: Template | None = None) -> DataFrame:
    """One row for each conversation, read back from its segments in their order.

    The formatted text alone gives roles and texts; the loss flags give what is learned.
    """
    template = template or Template()
    schema = StructType([segments.schema["conv_id"], StructField("n_turns", LongType()), StructField("turns_sha256", StringType()),
                         StructField("loss_chars", LongType()), StructField("loss_sha256", StringType()),
                         StructField("formatted_chars", LongType()), StructField("in_order", BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, now, turns, learned, counts = None, object(), None, None, None
        done: list[tuple] = []

        def close() -> None:
            if turns is not None:
                done.append((now, counts[0], turns.hexdigest(), counts[1], learned.hexdigest(), counts[2], counts[3]))

        def packed() -> pa.RecordBatch:
            types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names=schema.names)

        for batch in batches:
            kind = batch.schema.types[0]
            for conv, _, part, text, loss, valid in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conv != now:
                    close()
                    now, turns, learned, counts = conv, hashlib.sha256(), hashlib.sha256(), [0, 0, 0, True]
                counts[2] += len(text)
                counts[3] = counts[3] and valid
                if part == 0:
                    name = template.restore(text[len(template.turn_start) : -len(template.role_end)])
                    name = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], name)
                    turns.update(f"{name}\n".encode())
                    counts[0] += 1
                elif part == 1:
                    plain = template.restore(text)
                    turns.update(f"{plain}\n".encode())
                    if loss:
                        learned.update(plain.encode())
                        counts[1] += len(plain)
            if done:
                yield packed()
                done.clear()
        close()
        if done:
            yield packed()

    return segments.mapInArrow(run, schema)

"""Conversations as training text: one formatted string each, with the spans that carry loss."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import whole_groups
from feedlens.llm.templates import compile_template
from feedlens.session import ship_package

CHAT_TEMPLATE = (
    "{% for turn in turns %}<|im_start|>{{ turn.role | header }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | plain }}{% endgeneration %}"
    "{% else %}{{ turn.text | plain }}{% endif %}<|im_end|>\n{% endfor %}"
)
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)
FORMATTED = "conv_id long, text string, loss_spans array<struct<start:int,end:int>>"
READ = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long")
FLUSH_CHARS = 4_000_000


def escape(text: str) -> str:
    r"""Text in which no ``<|`` is left, so that nothing in it reads as a control string: ``<|`` becomes ``<\|``,
    and what looks escaped already gets one backslash more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_header(role: str) -> str:
    """A role as one line without control strings."""
    return role.replace("\\", "\\\\").replace("\n", "\\n").replace("|", "\\p")


def unescape_header(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: {"n": "\n", "p": "|"}.get(m[1], m[1]), role)


def format_conversations(rows: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """Render each conversation of rows (conv_id, turn, role, text) to ``text`` and its ``loss_spans``.

    Rows go by turn, ties by role and text, a missing turn first; null role or text is empty. Repeated
    rows are turns of their own. Spans are in code points. Rows stream through a task in order, so it
    holds one conversation at a time; other columns are not read. No rows give no conversations.
    """
    ship_package(rows.sparkSession)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rendered = compile_template(template, {"plain": escape, "header": escape_header})
        done, size = [], 0

        def flush() -> pa.RecordBatch:
            ids, texts, spans = zip(*done)
            spans = [[{"start": a, "end": b} for a, b in s] for s in spans]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(texts, pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                names=["conv_id", "text", "loss_spans"])

        for table in whole_groups(batches, "_key"):
            conversations: dict = {}
            for conv_id, role, text in zip(*(table[c].to_pylist() for c in ("conv_id", "role", "text"))):
                conversations.setdefault(conv_id, []).append({"role": role, "text": text})
            for conv_id, turns in conversations.items():
                text, spans = rendered({"turns": turns})
                done.append((conv_id, text, spans))
                size += len(text)
                if size > FLUSH_CHARS:
                    yield flush()
                    done, size = [], 0
        if done:
            yield flush()

    turns = rows.select(F.xxhash64("conv_id").alias("_key"), "conv_id", "turn",
                        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return (turns.repartition("_key").sortWithinPartitions("_key", "turn", "role", "text")
            .select("_key", "conv_id", "role", "text").mapInArrow(render, FORMATTED))


def read_back(formatted: DataFrame) -> DataFrame:
    """Recover the turns and the learned text from formatted conversations, as counts and SHA-256 digests.

    ``turns_sha256`` covers role, line end, text, line end of every turn; ``loss_sha256`` the unescaped
    text under the loss spans, joined.
    """
    ship_package(formatted.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                turns = [(unescape_header(r), unescape(t)) for r, t in TURN.findall(text)]
                whole = "".join(f"{r}\n{t}\n" for r, t in turns)
                learned = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                rows.append((conv_id, len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned),
                             hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
                names = [c.split()[0] for c in READ.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    return formatted.select("conv_id", "text", "loss_spans").mapInArrow(read, READ)

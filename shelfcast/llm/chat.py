"""Chat records of many layouts as one formatted text with a loss mask, and back.

A record's fingerprint is a hash of its nested field paths, whatever their values.
It selects one of the declared layouts, which says where the turns are.  All steps
are column expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Bytes from which on a record that can't be parsed is taken to be too large, not broken.
LARGE_RECORD = 16 << 20


class Layout(NamedTuple):
    """Field paths as ``field_paths`` writes them, and SQL for the turns in ``record``."""

    name: str
    paths: str
    turns: str


def _pair(user: str, assistant: str) -> str:
    return f"array(named_struct('role', 'user', 'text', {user}), named_struct('role', 'assistant', 'text', {assistant}))"


def _field(name: str) -> str:
    return f"variant_get(record, '$.{name}', 'string')"


LAYOUTS = [
    Layout(
        "messages",
        "OBJECT<messages: ARRAY<OBJECT<content: *, role: *>>>",
        "transform(variant_get(record, '$.messages', 'array<struct<role string, content string>>'),"
        " x -> named_struct('role', x.role, 'text', x.content))",
    ),
    Layout(
        "conversations",
        "OBJECT<conversations: ARRAY<OBJECT<from: *, value: *>>>",
        "transform(variant_get(record, '$.conversations', 'array<struct<`from` string, value string>>'),"
        " x -> named_struct('role', CASE x.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE x.`from` END,"
        " 'text', x.value))",
    ),
    Layout("prompt", "OBJECT<prompt: *, response: *>", _pair(_field("prompt"), _field("response"))),
    Layout("instruction", "OBJECT<instruction: *, output: *>", _pair(_field("instruction"), _field("output"))),
    Layout(
        "instruction with input",
        "OBJECT<input: *, instruction: *, output: *>",
        _pair(f"concat_ws('\\n\\n', {_field('instruction')}, nullif({_field('input')}, ''))", _field("output")),
    ),
]


def field_paths(record: Column) -> Column:
    """The nested fields of a variant, in name order, without the types of their values."""
    return F.regexp_replace(F.schema_of_variant(record), r"(?<=: |ARRAY<)(?!OBJECT<|ARRAY<)[A-Z_]+(\([0-9,]*\))?", "*")


def canonical_turns(records: DataFrame, json_column: str = "record", layouts: list[Layout] | None = None) -> DataFrame:
    """``records`` with ``layout``, its name, and ``turns``, an array of (role, text).

    A null record, text that isn't JSON and a layout that isn't declared give null for
    both; null roles and texts inside a record become empty.  A record of more
    than ``LARGE_RECORD`` bytes is read too, but stops the job if it can't be parsed:
    Spark parses no record over 128 MB, and its turns would be lost.
    """
    json = F.col(json_column)
    refused = F.when(F.octet_length(json) > LARGE_RECORD, F.raise_error("a chat record is too large to be parsed").cast("variant"))
    found = records.withColumn("_record", F.coalesce(F.try_parse_json(json), refused))
    fingerprint = F.xxhash64(field_paths(F.col("_record")))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role: string, text: string>>")
    for layout in layouts or LAYOUTS:
        known = F.col("_fingerprint") == F.xxhash64(F.lit(layout.paths))
        name = F.when(known, F.lit(layout.name)).otherwise(name)
        turns = F.when(known, F.expr(layout.turns.replace("record", "_record"))).otherwise(turns)
    filled = F.transform(
        turns, lambda x: F.struct(F.coalesce(x["role"], F.lit("")).alias("role"), F.coalesce(x["text"], F.lit("")).alias("text"))
    )
    return found.withColumn("_fingerprint", fingerprint).withColumns({"layout": name, "turns": filled}).drop("_record", "_fingerprint")


def _escaped(text: Column) -> Column:
    """A text in which no control string can start; one backslash more where one could."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(chats: DataFrame, turns_column: str = "turns", trained_role: str = "assistant") -> DataFrame:
    """``chats`` with ``chat``, the formatted text, and ``loss_spans`` (start, end) in it.

    Spans count code points from 0 and cover the texts of ``trained_role`` alone.
    Texts may hold anything, the control strings included.  Null turns give null for
    both; no turns give an empty text.
    """
    parts = F.transform(
        turns_column,
        lambda x: F.struct(
            F.concat(F.lit(TURN), _escaped(x["role"]), F.lit(TEXT)).alias("head"),
            _escaped(x["text"]).alias("text"),
            (x["role"] == trained_role).alias("trained"),
        ),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def add(so_far: Column, part: Column) -> Column:
        first = so_far["at"] + F.length(part["head"])
        last = first + F.length(part["text"])
        span = F.struct(first.alias("start"), last.alias("end"))
        spans = F.when(part["trained"], F.array_append(so_far["spans"], span)).otherwise(so_far["spans"])
        return F.struct((last + len(END)).alias("at"), spans.alias("spans"))

    return (
        chats.withColumn("_parts", parts)
        .withColumns(
            {
                "chat": F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["text"], F.lit(END))), ""),
                "loss_spans": F.aggregate("_parts", start, add, lambda x: x["spans"]),
            }
        )
        .drop("_parts")
    )


def read_chats(formatted: DataFrame) -> DataFrame:
    """``formatted`` with what its ``chat`` says: ``read_turns``, and ``loss_texts`` under the mask."""
    ends = F.split("chat", r"<\|end\|>")
    turns = F.transform(
        F.slice(ends, F.lit(1), F.size(ends) - 1),
        lambda x: F.struct(
            _unescaped(F.substring_index(F.substring(x, len(TURN) + 1, 1 << 30), TEXT, 1)).alias("role"),
            _unescaped(F.substring_index(x, TEXT, -1)).alias("text"),
        ),
    )
    under = F.transform("loss_spans", lambda s: _unescaped(F.substring(F.col("chat"), s["start"] + 1, s["end"] - s["start"])))
    return formatted.withColumns({"read_turns": turns, "loss_texts": under})


def chat_digests(records: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Format JSON ``record`` values and sum up what reads back from the formatted texts."""
    read = read_chats(format_chats(canonical_turns(records)))
    told = F.transform("read_turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    trained = F.array_join("loss_texts", "")
    return read.select(
        id_column,
        F.size("read_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(told, "").cast("binary"), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained.cast("binary"), 256).alias("loss_sha256"),
        F.length("chat").cast("long").alias("formatted_chars"),
        "layout",
    )

"""Chat records of many layouts as canonical turns, and turns as marked training text.

A record is JSON text. The field paths it has, hashed, select a declarative mapping to turns.
Formatted text marks turns with control strings ``<|...|>``. Where a text holds such an opening itself, a backslash is put
between ``<`` and ``|`` (one more, if there are some), which reading back removes, so any text survives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A record of a known layout is read whole, whatever the length of its texts, or stops the job.
READING = {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}
LARGE_SHAPE = 1 << 24       # characters without the texts, from which a record that cannot be read stops the job
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """A layout is known by the field paths of ``sample``; ``turns`` is a SQL expression over the record ``r``."""
    name: str
    sample: str
    turns: str


def _turn(role: str, text: str) -> str:
    return f"named_struct('role', {role}, 'text', {text})"


def _speaker(field: str) -> str:
    return f"case {field} when 'human' then 'user' when 'gpt' then 'assistant' else {field} end"


USER, ASSISTANT = "'user'", "'assistant'"
WITH_INPUT = "concat_ws('\\n\\n', r.instruction, nullif(r.input, ''))"
# Every field that a mapping reads.
FIELDS = ("messages array<struct<role:string,content:string>>, conversations array<struct<`from`:string,value:string>>, "
          "prompt string, response string, instruction string, input string, output string")
LAYOUTS = (
    Layout("messages", '{"messages":[{"role":"","content":""}]}',
           f"transform(r.messages, m -> {_turn('m.role', 'm.content')})"),
    Layout("conversations", '{"conversations":[{"from":"","value":""}]}',
           f"transform(r.conversations, m -> {_turn(_speaker('m.from'), 'm.value')})"),
    Layout("prompt", '{"prompt":"","response":""}',
           f"array({_turn(USER, 'r.prompt')}, {_turn(ASSISTANT, 'r.response')})"),
    Layout("instruction", '{"instruction":"","output":""}',
           f"array({_turn(USER, 'r.instruction')}, {_turn(ASSISTANT, 'r.output')})"),
    Layout("instruction with input", '{"instruction":"","input":"","output":""}',
           f"array({_turn(USER, WITH_INPUT)}, {_turn(ASSISTANT, 'r.output')})"),
)


def fingerprint(record: Column) -> Column:
    """A hash of the nested field names of a JSON text, whatever their order and types; null if it is no JSON.

    Texts are blanked first, since their length is limited where a record's shape is read.
    """
    blanked = F.regexp_replace(record, rf'(?s)({_STRING}\s*+:)|(?=(")){_STRING}', "$1$2$2")
    parsed = F.when(F.length(blanked) > LARGE_SHAPE, F.parse_json(blanked)).otherwise(F.try_parse_json(blanked))
    shape = F.schema_of_variant(parsed)
    return F.xxhash64(F.regexp_replace(shape, r": [A-Z]+(\([0-9, ]+\))?(?=[,>])", ""))


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``layout`` and ``turns`` (role and text; a null one is empty). Both are null for a layout not listed."""
    shapes = [fingerprint(F.lit(known.sample)) for known in layouts]
    read = records.withColumn("_shape", fingerprint(F.col(record)))
    read = read.withColumn("r", F.when(F.col("_shape").isin(shapes), F.from_json(record, FIELDS, READING)))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for known, shape in reversed([*zip(layouts, shapes, strict=True)]):
        found = F.col("_shape") == shape
        layout = F.when(found, known.name).otherwise(layout)
        turns = F.when(found, F.expr(known.turns).cast(TURNS)).otherwise(turns)
    filled = F.transform(turns, lambda t: F.struct(F.coalesce(t.role, F.lit("")).alias("role"),
                                                   F.coalesce(t.text, F.lit("")).alias("text")))
    return read.withColumns({"layout": layout, "turns": filled}).drop("_shape", "r")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_turns(rows: DataFrame, turns: str = "turns", learned_role: str = "assistant") -> DataFrame:
    """Add ``segments`` (text and whether a model learns it, in order) and ``formatted``, all segments in one.

    The loss mask covers exactly the escaped texts of ``learned_role``. Null turns give nulls, no turns an empty text.
    """
    def parts(t: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))
        opening = F.concat(F.lit("<|turn|>"), escape(t.role), F.lit("<|text|>"))
        return F.array(segment(opening, F.lit(False)), segment(escape(t.text), t.role == learned_role),
                       segment(F.lit("<|end|>"), F.lit(False)))
    segmented = rows.withColumn("segments", F.flatten(F.transform(turns, parts)))
    return segmented.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s.text), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text."""
    marked = F.filter(F.split(formatted, r"<\|turn\|>", -1), lambda t: t != "")
    def turn(t: Column) -> Column:
        halves = F.split(F.regexp_replace(t, r"<\|end\|>$", ""), r"<\|text\|>", 2)
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))
    return F.transform(marked, turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")

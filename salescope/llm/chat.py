"""Chat formatting with a template that can be parsed back exactly.

Each turn is rendered between control strings. A turn is first rendered as it
is and parsed again by the template's grammar; if that does not give the turn
back, its text holds something that the grammar would read as control, and the
turn is escaped. Everything is built from DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.frames import column

START, END = "<|im_start|>", "<|im_end|>"
CONTROL = "<|"
TRAINED_ROLE = "assistant"

# In escaped text, "<" and "|" never stand together: one more backslash stands between them than in the text.
_OPENERS, _ESCAPED_OPENERS = r"<(\\*)\|", r"<\\(\\*)\|"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _OPENERS, r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED_OPENERS, "<$1|")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of structs of ``role`` and ``text``.

    A text ends where the first control string begins, whichever that is.
    """
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, place: place > 0)

    def turn(block: Column) -> Column:
        line = F.instr(block, "\n")
        body = F.substring_index(F.substring(block, line + F.lit(1), F.length(block)), CONTROL, 1)
        return F.struct(_unescape_role(F.substring(block, F.lit(1), line - 1)).alias("role"), unescape(body).alias("text"))

    return F.transform(blocks, turn)


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", trained_role: str = TRAINED_ROLE,
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` text and ``loss_spans``.

    ``loss_spans`` are the stretches of ``formatted`` (1-based ``start`` and
    ``length``, in characters) that a model is trained on: the texts of
    ``trained_role``, without the template around them. Turns stand in order of
    ``turn``, null turns last, equal ones by role and text; repeated rows are
    repeated turns. A null role or text is an empty one. ``parse`` gives all
    turns back exactly, whatever control strings their texts hold; the text of
    a span is read with ``unescape``.
    """
    source = turns.select(
        column(conversation).alias("conversation"), column(turn).alias("turn"),
        F.coalesce(column(role), F.lit("")).alias("role"), F.coalesce(column(text), F.lit("")).alias("text"),
    )
    plain = parse(render(_escape_role(F.col("role")), F.col("text")))
    kept = source.withColumn("shown", F.when(plain == F.array(F.struct("role", "text")), F.col("text")).otherwise(escape(F.col("text"))))
    rendered = kept.withColumn("head", F.length(_escape_role(F.col("role"))) + len(START) + 1).withColumn(
        "block", render(_escape_role(F.col("role")), F.col("shown")))
    by_turn = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    placed = rendered.select(
        "conversation", F.row_number().over(by_turn).alias("place"), "block",
        F.when(F.col("role") == trained_role, F.struct(
            (F.sum(F.length("block").cast("long")).over(by_turn.rowsBetween(Window.unboundedPreceding, 0)) - F.length("block") + F.col("head") + 1).alias("start"),
            F.length("shown").cast("long").alias("length"))).alias("span"),
    )
    ordered = F.array_sort(F.collect_list(F.struct("place", "block", "span")))
    return placed.groupBy("conversation").agg(ordered.alias("turns")).select(
        F.col("conversation").alias(conversation),
        F.concat_ws("", F.transform("turns", lambda t: t["block"])).alias("formatted"),
        F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull()).alias("loss_spans"),
    )

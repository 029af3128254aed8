"""Chat formatting with a grammar that reads back exactly what was written.

    conversation := "<s>" turn*
    turn         := "[INST]" role "[/INST]" text "</s>"

A text may itself hold one of these control strings. The formatter therefore reparses what it has
rendered, compares the recovered turns with the source and, where they differ, renders the
conversation again with its control strings escaped: a backslash goes in after the first character
(`</s>` becomes `<\\/s>`), and a string that already looks escaped gets one more. The parser takes one
backslash off each, so the second rendering always reads back; a difference there raises an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

START, END, ROLE_OPEN, ROLE_CLOSE = "<s>", "</s>", "[INST]", "[/INST]"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)(/?(?:s>|INST\]))", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)(/?(?:s>|INST\]))", "$1$2$3")


def _turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def render(turns: Column) -> Column:
    """The formatted conversation of an array of (role, text) turns."""
    parts = F.transform(
        turns, lambda t: F.concat(F.lit(ROLE_OPEN), t["role"], F.lit(ROLE_CLOSE), t["text"], F.lit(END))
    )
    return F.concat(F.lit(START), F.array_join(parts, ""))


def _segments(formatted: Column) -> Column:
    """The turns as written, still escaped and without their closing control string."""
    pieces = F.split(F.substr(formatted, F.lit(len(START) + 1)), END)
    return F.slice(pieces, F.lit(1), F.size(pieces) - 1)


def parse(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""

    def turn(segment: Column) -> Column:
        close = F.instr(segment, ROLE_CLOSE)
        role = F.substr(segment, F.lit(len(ROLE_OPEN) + 1), close - len(ROLE_OPEN) - 1)
        return _turn(unescape(role), unescape(F.substr(segment, close + len(ROLE_CLOSE))))

    return F.transform(_segments(formatted), turn)


def loss_spans(formatted: Column, trained_role: str = "assistant") -> Column:
    """Where the texts to train on stand: (start, length) in code points, start counted from 0."""
    head = f"{ROLE_OPEN}{trained_role}{ROLE_CLOSE}"
    span = "struct<start:int,length:int>"
    begin = F.struct(
        F.lit(len(START)).alias("at"), F.array().cast(f"array<{span}>").alias("spans")
    )

    def step(state: Column, segment: Column) -> Column:
        here = F.struct((state["at"] + len(head)).alias("start"), (F.length(segment) - len(head)).alias("length"))
        return F.struct(
            (state["at"] + F.length(segment) + len(END)).alias("at"),
            F.when(F.startswith(segment, F.lit(head)), F.concat(state["spans"], F.array(here.cast(span))))
            .otherwise(state["spans"]).alias("spans"),
        )

    return F.aggregate(_segments(formatted), begin, step, lambda state: state["spans"])


def format_chats(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted text and loss_spans over it.

    Takes conv_id, turn, role and text; other columns are ignored. Turns are ordered by `turn`, ties
    and repeated rows by role and text, NULL first. A NULL role or text counts as empty. A NULL
    conv_id is one conversation. A conversation is the unit of output and is held in one row.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    source = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows")).select(
        "conv_id", F.transform("rows", lambda r: _turn(r["role"], r["text"])).alias("source")
    )
    plain = source.withColumn("plain", render(F.col("source")))
    escaped = F.transform("source", lambda t: _turn(escape(t["role"]), escape(t["text"])))
    formatted = plain.withColumn(
        "formatted", F.when(parse(F.col("plain")) == F.col("source"), F.col("plain")).otherwise(render(escaped))
    )
    checked = F.when(parse(F.col("formatted")) == F.col("source"), F.col("formatted")).otherwise(
        F.raise_error(F.lit("a formatted conversation does not read back as its source"))
    )
    return formatted.select("conv_id", checked.alias("formatted")).withColumn(
        "loss_spans", loss_spans(F.col("formatted"))
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and report, from the formatted text alone, what it holds.

    Per conversation: the number of turns, a digest of the turns read back, the size and digest of
    the unescaped text under the loss spans, and the formatted size.
    """
    chats = format_chats(conversations).withColumn("turns", parse(F.col("formatted")))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.transform(
        "loss_spans", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["length"]))
    )
    return chats.withColumn("trained", F.array_join(trained, "")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def conversations_formatted(spark: SparkSession, root: str) -> DataFrame:
    """Format the stored `conversations` table and report on each conversation."""
    return chat_digests(spark.read.parquet(f"{root}/conversations.parquet"))

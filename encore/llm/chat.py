"""Conversations formatted for training, with typed content parts.

A turn is written as ``<s>role[INST]content</s>``. Its content is a list of parts: text, or an
attached image, audio clip or document. A visitor walks the parts in order; text is escaped, an
attachment becomes a placeholder such as ``<image>``, and its reference and the number of tokens
it will take are recorded beside the text. In escaped text every ``<`` and ``[`` is followed by a
backslash and every backslash is doubled, so no control string survives and reading back is
exact. Everything is Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, SPEAKS, CLOSE = "<s>", "[INST]", "</s>"
#: Tokens for each unit of an attachment: image tiles, seconds of audio, document pages.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 800}
PART = "array<struct<kind string, text string, reference string, units int>>"


def escape(text: Column) -> Column:
    """Text in which no control string can occur; null becomes empty."""
    out = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    for mark in "<[":
        out = F.replace(out, F.lit(mark), F.lit(mark + "\\"))
    return out


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, r"([<\[])\\|\\(\\)", "$1$2")


def text_parts(text: Column) -> Column:
    """A text as a content of one part."""
    return F.array(F.struct(
        F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("reference"),
        F.lit(0).alias("units"))).cast(PART)


def _is_text(part: Column) -> Column:
    return ~F.coalesce(part["kind"].isin(*UNIT_TOKENS), F.lit(False))


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _visit(role: Column, parts: Column) -> Column:
    """A turn as segments in order, each with its place under the loss mask."""
    learned = F.coalesce(role == "assistant", F.lit(False))
    return F.concat(
        F.array(_segment(F.concat(F.lit(OPEN), escape(role), F.lit(SPEAKS)), F.lit(False))),
        F.transform(F.coalesce(parts, F.array().cast(PART)), lambda part: _segment(
            F.when(_is_text(part), escape(part["text"])).otherwise(F.concat(F.lit("<"), part["kind"], F.lit(">"))),
            learned & _is_text(part))),
        F.array(_segment(F.lit(CLOSE), F.lit(False))),
    )


def _attachments(parts: Column) -> Column:
    tokens = F.create_map(*[F.lit(x) for pair in UNIT_TOKENS.items() for x in pair])
    return F.transform(F.filter(F.coalesce(parts, F.array().cast(PART)), lambda part: ~_is_text(part)), lambda part: F.struct(
        part["kind"].alias("kind"), part["reference"].alias("reference"),
        (F.coalesce(part["units"], F.lit(0)) * tokens[part["kind"]]).cast("long").alias("tokens")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per `conv_id` from turns with `turn`, `role` and `parts`.

    `segments` holds the formatted text in pieces with the loss mask on each, `formatted` the whole
    text, `attachments` the references in the order of their placeholders, and `attachment_tokens`
    the tokens that they expand to. Turns follow each other by `turn`, nulls first; repeated turn
    numbers by role, then by content. A part of unknown or null kind counts as text. Only the
    text of the role `assistant` is under the mask. A conversation is one text, so its turns
    meet in one row.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", "role", _visit(F.col("role"), F.col("parts")).alias("segments"),
        _attachments(F.col("parts")).alias("attachments")).alias("row"))
    return (
        rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .select("conv_id", F.flatten("rows.segments").alias("segments"), F.flatten("rows.attachments").alias("attachments"))
        .withColumn("formatted", F.array_join("segments.text", ""))
        .withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and learned text recovered from the output, as counts and SHA-256 digests."""
    turns = F.transform(
        F.filter(F.split("formatted", CLOSE, -1), lambda turn: turn.startswith(OPEN)),
        lambda turn: F.split(F.substring(turn, len(OPEN) + 1, 1 << 30), r"\[INST\]", 2))
    said = F.transform(turns, lambda turn: F.concat(unescape(turn[0]), F.lit("\n"), unescape(turn[1]), F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return (
        formatted.select("conv_id", said.alias("said"), F.array_join(learned, "").alias("learned"),
                         F.length("formatted").cast("long").alias("formatted_chars"))
        .select("conv_id", F.size("said").cast("long").alias("n_turns"), F.sha2(F.array_join("said", ""), 256).alias("turns_sha256"),
                F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
    )

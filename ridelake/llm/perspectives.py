"""Chat formatting: one training example per participant of a dialogue.

A conversation with several speakers can train a model to take any of their
parts.  For each speaker the dialogue is written once with that speaker as the
assistant and everybody else as a named user; only the speaker's own words, and the
mark that ends them, are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTEXT_ROLE = "system"
END = "<|end|>"


def _harmless(text: Column) -> Column:
    """The text with ``<|`` written as ``< |``, so that no message can open or end a turn."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def _opening_instructions(said: DataFrame, messages: DataFrame) -> DataFrame:
    """The instructions given before anybody speaks, once for every later part of their conversation."""
    is_speaker = F.col("role").isNotNull() & (F.col("role") != CONTEXT_ROLE)
    long = (
        messages.groupBy("conv_id", "part")
        .agg(F.min(F.when(is_speaker, F.col("turn"))).alias("start"))
        .groupBy("conv_id")
        .agg(F.min("start").alias("start"), F.collect_list("part").alias("parts"))
        .where(F.size("parts") > 1)
    )
    opening = said.where(F.col("role") == CONTEXT_ROLE).join(long, "conv_id").where("turn IS NULL OR turn <= start")
    later = F.filter("parts", lambda p: p > F.col("part"))
    return opening.withColumn("part", F.explode(later)).select(said.columns)


def rotate_perspectives(messages: DataFrame, part_turns: int = 256) -> DataFrame:
    """Render every conversation from the view of each of its speakers.

    ``messages`` has ``conv_id``, ``turn``, ``role`` (the speaker's name) and
    ``text``.  Returns one row per conversation, speaker and part: ``conv_id``,
    ``speaker``, ``part``, ``n_messages``, ``text`` and ``mask``, an array of
    (``start``, ``length``) spans of ``text`` in characters, from 0, that hold the
    speaker's messages with their end marks.  Control marks within messages and names
    are broken up by a space.  Part p holds turns from p * ``part_turns`` on, so that no
    row grows with the length of a conversation.  A speaker who is silent in a
    part has an empty mask there.

    Instructions (role ``system``) are context: shown to every speaker, spoken
    by none.  Those given before anybody speaks head every part; later ones
    stay where they were said.  Repeated rows count once.  A NULL text is an empty message; a
    NULL role is an unnamed user who gets no example; messages without a turn
    come first.  Line breaks and ``:`` in names become ``_``.  A conversation
    without speakers gives no row.
    """
    messages = messages.withColumn("part", F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)))
    said = messages.select("conv_id", "part", "turn", "role", _harmless(F.coalesce("text", F.lit(""))).alias("text")).distinct()
    speakers = (
        said.where(F.col("role").isNotNull() & (F.col("role") != CONTEXT_ROLE))
        .select("conv_id", F.col("role").alias("speaker"))
        .distinct()
    )
    name = _harmless(F.regexp_replace(F.coalesce("role", F.lit("")), r"[\r\n:]", "_"))
    own = F.coalesce(F.col("role") == F.col("speaker"), F.lit(False))
    head = (
        F.when(own, "<|assistant|>\n")
        .when(F.col("role") == CONTEXT_ROLE, "<|system|>\n")
        .otherwise(F.concat(F.lit("<|user|>"), name, F.lit(":\n")))
    )
    tail = F.lit(f"{END}\n")
    key = ["conv_id", "speaker", "part"]
    order = Window.partitionBy(*key).orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rendered = (
        said.union(_opening_instructions(said, messages))
        .join(speakers, "conv_id")
        .withColumns({"own": own, "head": head})
        .withColumn("size", F.length("head") + F.length("text") + F.length(tail))
        .withColumns({"place": F.row_number().over(order), "before": F.sum("size").over(order) - F.col("size")})
    )
    span = F.struct(
        (F.col("before") + F.length("head")).cast("long").alias("start"), (F.length("text") + len(END)).cast("long").alias("length")
    )
    message = F.struct("place", F.concat("head", "text", tail).alias("shown"), F.when(F.col("own"), span).alias("span"))
    return (
        rendered.groupBy(*key)
        .agg(F.sort_array(F.collect_list(message)).alias("all"))
        .select(
            *key,
            F.size("all").cast("long").alias("n_messages"),
            F.array_join("all.shown", "").alias("text"),
            F.filter("all.span", lambda x: x.isNotNull()).alias("mask"),
        )
    )

"""Multi-party dialogues rendered from every participant's point of view.

For each participant of a conversation the dialogue is rendered once with that
speaker as the assistant and everyone else as a named user, so one recorded
conversation trains a model in every role. A rendition is kept as one row per
message, in order of ``position``: a dialogue of any length never has to fit
into one row or task. ``trained`` and the ``mask`` range mark the characters
that count for the loss, which are the assistant's own words and the end mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

# Roles that speak to the model from outside; they keep their role in every rendition.
OUTSIDE = ("system", "tool")


def header_name(speaker: Column) -> Column:
    """A speaker as it can stand in a header; without a name it is ``unknown``."""
    name = F.regexp_replace(speaker, r"[^\p{L}\p{M}\p{N}_.-]+", "_")
    return F.when(name == "", F.lit("unknown")).otherwise(name)


def rotate_perspectives(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    outside: tuple[str, ...] = OUTSIDE,
) -> DataFrame:
    """One row per conversation, participant (``perspective``) and message.

    ``rendered`` is the message with its header and end mark; the rendition is
    the concatenation by ``position`` (the turn; repeated turns keep all their
    rows, in order of speaker and text). ``mask_start`` and ``mask_end`` are
    character offsets into ``rendered``, null where nothing is trained.

    Speakers are told apart as they are written, but for spaces around them. If
    two of a conversation would have the same header name, the later ones in
    alphabetical order are numbered: ``Ann_Lee`` and ``Ann_Lee~2``.

    A null text is an empty message, a null speaker takes part as ``unknown``,
    and header marks inside a text are broken up so that they can't end a
    message. A conversation held only by outside roles has no participant and
    gives no rows.

    Participants are distinct speakers per conversation, found by a pre-aggregated
    count; joining them to the turns multiplies a conversation by its number of
    participants, which is what the renditions consist of.
    """
    said = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("position"),
        F.trim(F.coalesce(F.col(speaker), F.lit(""))).alias("speaker"),
        F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >").alias("said"),
    )
    same_name = Window.partitionBy("conversation", "name").orderBy("speaker")
    named = (
        said.filter(~F.col("speaker").isin(*outside))
        .select("conversation", "speaker")
        .distinct()
        .withColumn("name", header_name(F.col("speaker")))
        .withColumn("place", F.row_number().over(same_name))
        .withColumn("name", F.when(F.col("place") == 1, F.col("name")).otherwise(F.concat_ws("~", "name", "place")))
        .drop("place")
    )
    said = said.join(named, ["conversation", "speaker"], "left")
    participants = named.select("conversation", F.col("name").alias("perspective"))
    own = F.col("trained")
    role = (
        F.when(own, F.lit("assistant")).when(F.col("speaker").isin(*outside), F.col("speaker")).otherwise(F.lit("user"))
    )
    name = F.when(F.col("role") == "user", F.col("name"))
    header = F.concat(
        F.lit(START), F.col("role"), F.coalesce(F.concat(F.lit(" name="), F.col("name")), F.lit("")), F.lit("\n")
    )
    rendered = F.concat("header", "said", F.lit(f"{END}\n"))
    return (
        said.join(participants, "conversation")
        .withColumn("trained", F.coalesce(F.col("name") == F.col("perspective"), F.lit(False)))
        .withColumn("role", role)
        .withColumn("name", name)
        .withColumn("header", header)
        .select(
            F.col("conversation").alias(conversation),
            "perspective",
            "position",
            "role",
            "name",
            rendered.alias("rendered"),
            "trained",
            F.when(own, F.length("header")).alias("mask_start"),
            F.when(own, F.length("header") + F.length("said") + len(END)).alias("mask_end"),
        )
    )

"""Chat transcripts rendered once from the view of each participant.

In a participant's rendering that speaker is the assistant and everybody else a named
user. Spans mark the characters that a model should learn: the assistant's own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNNAMED = "unnamed"


def _without_markers(words: Column) -> Column:
    """Words in which ``<|im_start|>`` and ``<|im_end|>`` have a blank after ``<|``, so that they open or close no turn."""
    return F.regexp_replace(words, r"<\|(?=im_(start|end)\|>)", "<| ")


def rotate_perspectives(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    system: str = "system",
    part_turns: int = 64,
) -> DataFrame:
    """One row per conversation, participant and part of up to ``part_turns`` turn numbers.

    Columns: ``conv_id, assistant, part, text, learn, n_turns``; ``learn`` holds the start
    and end, in characters of ``text``, of what the participant said. The parts of a
    conversation, joined in order, are its whole rendering, so no task holds a dialogue of any
    length whole.

    Turns by ``system`` are instructions: every view shows them, none is rendered for them;
    a conversation of nothing else gives no row. Turns are in order of their number, then of
    speaker and text; repeated turns are all rendered. A null text is empty, a null speaker
    is called ``unnamed``, markers of turns inside a text or name are broken up by a blank, line
    breaks in a name become blanks, turns without a number form part -1, and rows without a conversation
    id form one conversation. Further columns are ignored.
    """
    said = turns.select(
        F.col(conversation).alias("conv_id"),
        F.col(turn).alias("at"),
        F.coalesce(F.col(speaker), F.lit(UNNAMED)).alias("speaker"),
        _without_markers(F.coalesce(F.col(text), F.lit(""))).alias("said"),
    )
    people = said.where(F.col("speaker") != system).select(F.col("conv_id").alias("conv"), F.col("speaker").alias("assistant")).distinct()
    own = F.col("speaker") == F.col("assistant")
    head = (
        F.when(own, F.lit("<|im_start|>assistant\n"))
        .when(F.col("speaker") == system, F.lit("<|im_start|>system\n"))
        .otherwise(F.concat(F.lit("<|im_start|>user name="), _without_markers(F.translate("speaker", "\r\n", "  ")), F.lit("\n")))
    )
    shown = said.join(people, F.col("conv_id").eqNullSafe(F.col("conv"))).select(
        "conv_id",
        "assistant",
        F.coalesce(F.floor(F.col("at") / part_turns), F.lit(-1)).cast("long").alias("part"),
        F.struct("at", "speaker", "said", own.alias("own"), head.alias("head")).alias("one"),
    )
    whole = shown.groupBy("conv_id", "assistant", "part").agg(F.sort_array(F.collect_list("one")).alias("all"))
    end = "<|im_end|>\n"
    # Folds the turns into the spans learnt so far and the length of the text up to here.
    spans = F.aggregate(
        "all",
        F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start:int,end:int>>").alias("learn")),
        lambda done, one: F.struct(
            (done["length"] + F.length(one["head"]) + F.length(one["said"]) + len(end)).alias("length"),
            F.when(
                one["own"],
                F.concat(
                    done["learn"],
                    F.array(
                        F.struct(
                            (done["length"] + F.length(one["head"])).alias("start"),
                            (done["length"] + F.length(one["head"]) + F.length(one["said"])).alias("end"),
                        )
                    ),
                ),
            )
            .otherwise(done["learn"])
            .alias("learn"),
        ),
        lambda done: done["learn"],
    )
    return whole.select(
        "conv_id",
        "assistant",
        "part",
        F.array_join(F.transform("all", lambda one: F.concat(one["head"], one["said"], F.lit(end))), "").alias("text"),
        spans.alias("learn"),
        F.size("all").alias("n_turns"),
    )


def conversation_views(spark: SparkSession, tables: str) -> DataFrame:
    """Render every stored conversation from the view of each of its participants."""
    return rotate_perspectives(spark.read.parquet(f"{tables}/conversations.parquet"))

"""Dialogues rendered once from the perspective of every participant.

In a participant's version their own turns are the assistant's and are learned
from; everyone else speaks as a named user.  System turns belong to nobody and
stay system turns in every version.

A version is returned as one row per turn with its place in the rendered text,
so a conversation of any length spreads over many tasks: joined in the order
of ``start``, the segments of a version are its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablepulse.llm.components import ensure_checkpoint_dir

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
SYSTEM, NAMELESS = "system", "speaker"


def _spoken(text: Column) -> Column:
    """The text with turn markers taken apart, so that it cannot end its own turn."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >")


def perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``(<conv_col>, perspective, <turn_col>, speaker, segment, start, learn_start, learn_end)``.

    Positions count characters of the version's whole text; ``learn_start`` and
    ``learn_end`` enclose what the assistant says and are NULL in turns of
    others.  Turns go by their number (NULL last), then speaker, then text;
    repeated rows are repeated turns.  A speaker without a name is called
    ``speaker``, a NULL text is empty, and turns whose conversation is NULL
    form one conversation.  A conversation of system turns only has no version.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    name = F.lower(F.regexp_replace(F.trim(F.coalesce(F.col(role_col), F.lit(""))), r"\s+", "_"))
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.when(name == "", NAMELESS).otherwise(name).alias("speaker"), _spoken(F.col(text_col)).alias("said")
    )
    order = [F.col("turn").asc_nulls_last(), F.col("speaker"), F.col("said")]
    # Sorted stretches of bounded size; the checkpoint fixes which turn lies in which.
    rows = rows.repartitionByRange("conv", *order).withColumn("stretch", F.spark_partition_id()).checkpoint()
    voices = rows.where(F.col("speaker") != SYSTEM).select(F.col("conv").alias("of"), F.col("speaker").alias("perspective")).distinct()
    own = F.col("speaker") == F.col("perspective")
    head = F.when(own, "assistant\n").when(F.col("speaker") == SYSTEM, "system\n").otherwise(F.concat(F.lit("user name="), "speaker", F.lit("\n")))
    seen = rows.join(voices, F.col("conv").eqNullSafe(F.col("of"))).drop("of").withColumn("head", F.concat(F.lit(OPEN), head))
    seen = seen.withColumn("segment", F.concat("head", "said", F.lit(CLOSE)))

    version = ["conv", "perspective"]
    within = Window.partitionBy(*version, "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    seen = seen.withColumn("before", F.coalesce(F.sum(F.length("segment")).over(within), F.lit(0)))
    across = Window.partitionBy(*version).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = seen.groupBy(*version, "stretch").agg(F.sum(F.length("segment")).alias("size"))
    stretches = stretches.select(
        F.struct(*version, "stretch").alias("place"), F.coalesce(F.sum("size").over(across), F.lit(0)).alias("offset")
    )
    placed = seen.join(stretches, F.struct(*version, "stretch").eqNullSafe(F.col("place")))
    start = F.col("offset") + F.col("before")
    learn = start + F.length("head")
    return placed.select(
        F.col("conv").alias(conv_col),
        "perspective",
        F.col("turn").alias(turn_col),
        "speaker",
        "segment",
        start.alias("start"),
        F.when(own, learn).alias("learn_start"),
        F.when(own, learn + F.length("said") + len(CLOSE) - 1).alias("learn_end"),
    )

"""Training dialogues from every participant's perspective.

For each participant the whole dialogue is rendered with that speaker as the assistant and
all others as named users; the loss covers the assistant's turns only. Long dialogues come in
parts of at most ``PART`` turns, so that no task ever holds an unbounded one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.llm.store import stored

PART = 256
SYSTEM = "system"  # its turns set the scene for everyone; it is no participant


def _placed(turns: DataFrame) -> DataFrame:
    """Number the turns of each dialogue from 0, without gathering a dialogue in one task.

    Turns are range-partitioned and sorted. A turn's place is its place in its own partition
    plus the dialogue's turns in earlier partitions.
    """
    order = ["conv_id", "turn", "speaker", "text"]
    at = F.monotonically_increasing_id()
    ordered = stored(turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", at), "turns")
    ordered = ordered.withColumn("run", F.shiftright("at", 33))
    runs = ordered.groupBy("conv_id", "run").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("conv_id", "run", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"))
    return ordered.join(runs, ["conv_id", "run"]).select(*order, (F.col("at") + F.col("shift")).alias("place"))


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Render ``turns`` (conv_id, turn, speaker, text) once per participant.

    Returns one row per dialogue, participant and part: conv_id, participant, part (from 0),
    n_turns, text, and loss_spans (start and end in characters of the participant's own
    turns in text, with their end marks). The parts of a perspective, joined in order, are the
    whole dialogue.

    Turns are ordered by turn, then speaker and text. Exactly repeated turns count once. A null
    text is an empty turn, a null speaker is called unknown, and a null turn comes first. Turns
    without a conv_id belong to no dialogue and are left out. A dialogue with system turns only
    has no participants. An empty table gives no rows.
    """
    turns = turns.select(
        "conv_id", "turn", F.coalesce(F.col("speaker").cast("string"), F.lit("unknown")).alias("speaker"), F.coalesce("text", F.lit("")).alias("text")
    ).where("conv_id is not null").distinct()
    placed = _placed(turns)
    participants = placed.where(F.col("speaker") != SYSTEM).select("conv_id", F.col("speaker").alias("participant")).distinct()
    own = F.col("speaker") == F.col("participant")
    head = F.when(own, "<|im_start|>assistant\n").when(F.col("speaker") == SYSTEM, "<|im_start|>system\n").otherwise(
        F.concat(F.lit("<|im_start|>user name="), F.col("speaker"), F.lit("\n"))
    )
    body = F.concat("text", F.lit("<|im_end|>\n"))
    rendered = placed.join(participants, "conv_id").select(
        "conv_id", "participant", F.floor(F.col("place") / PART).alias("part"), "place", own.alias("own"), F.length(head).alias("head"), F.concat(head, body).alias("text")
    )
    keys = ["conv_id", "participant", "part"]
    end = F.sum(F.length("text")).over(Window.partitionBy(*keys).orderBy("place"))
    spans = F.struct((F.col("end") - F.length("text") + F.col("head")).alias("start"), F.col("end").alias("end"))
    return (
        rendered.withColumn("end", end)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "text"))), lambda t: t["text"]), "").alias("text"),
            F.array_sort(F.collect_list(F.when(F.col("own"), spans))).alias("loss_spans"),
        )
    )

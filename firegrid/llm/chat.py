"""Dialogues as training texts, one for each speaker's perspective.

A dialogue among several parties teaches a model to speak for each of them. For every
participant, it is rendered with that speaker as the assistant and all others as named users.
Only the assistant's own words count for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firegrid.llm.storage import stored

START, END = "<|im_start|>", "<|im_end|>"
#: A text covers this many turns at most; a longer dialogue goes on in further parts.
TURNS = 256


def plain(text: Column) -> Column:
    """Text that can't be mistaken for the marks between turns."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def numbered(said: DataFrame) -> DataFrame:
    """Number the turns of each dialogue from 0 by turn, role and text, in the column ``number``.

    All turns are sorted over ranges, so a dialogue of any length spreads over many tasks. A
    turn's number is its place within its range and the dialogue's turns in the ranges before.
    """
    order = ["conv_id", "turn", "role", "text"]
    # The upper bits of a place name the range, the lower 33 count its rows.
    placed = stored(said.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()), "dialogue-turns") \
        .withColumn("range", F.shiftright("place", 33))
    before = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("conv_id", "range").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size")).select(
        F.col("conv_id").alias("start_id"), F.col("range").alias("start_range"),
        (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(starts, placed["conv_id"].eqNullSafe(starts["start_id"]) & (placed["range"] == starts["start_range"])) \
        .select(*order, (F.col("place") + F.col("shift")).alias("number"))


def perspectives(conversations: DataFrame, turns: int = TURNS) -> DataFrame:
    """One training text for each dialogue, part and participant.

    Takes ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``. Returns ``conv_id``,
    ``part``, ``speaker``, ``n_turns``, the rendered ``text``, and ``learned``: the spans of code
    points, ends exclusive, that hold the speaker's words and the mark that ends them. The
    speaker's turns are headed ``assistant``, others ``user name=...``; ``system`` turns stay
    what they are and are nobody's perspective.

    Dialogues of more than ``turns`` turns are rendered in parts. Each begins with the system turns
    of the first part and is rendered for the participants who speak in it, as others could learn
    nothing from it. So a row holds no more than twice ``turns`` texts.

    Odd input: a null text is empty, a null role is the speaker ``unknown``, and turns without a
    number come first. A turn delivered more than once counts once; different
    texts with one number follow each other by speaker and text. Marks within texts are broken
    up by a space. Rows with a null ``conv_id`` form one dialogue. An empty table, or a dialogue
    of system turns only, gives no rows. Other columns are ignored.
    """
    said = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), plain(F.coalesce("text", F.lit(""))).alias("text")).distinct()
    dialogues = numbered(said).groupBy("conv_id", F.floor(F.col("number") / turns).alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("number", "role", "text"))).alias("turns"))
    system = F.filter("turns", lambda t: t["role"] == "system")
    opening = dialogues.where("part = 0").select(F.col("conv_id").alias("opened"), system.alias("opening")).where("size(opening) > 0")
    later = (F.col("part") > 0) & F.col("conv_id").eqNullSafe(F.col("opened"))
    dialogues = dialogues.join(opening, later, "left").select(
        "conv_id", "part", F.when(F.col("opening").isNull(), F.col("turns")).otherwise(F.concat("opening", "turns")).alias("turns"))
    speakers = F.array_distinct(F.filter(F.transform("turns", lambda t: t["role"]), lambda r: r != "system"))
    each = dialogues.select("*", F.explode(speakers).alias("speaker"))

    def heading(turn: Column) -> Column:
        who = F.when(turn["role"] == F.col("speaker"), F.lit("assistant")).when(turn["role"] == "system", F.lit("system")) \
            .otherwise(F.concat(F.lit("user name="), plain(F.regexp_replace(turn["role"], r"\s+", "_"))))
        return F.concat(F.lit(START), who, F.lit("\n"))

    rendered = F.transform("turns", lambda t: F.struct(
        heading(t).alias("head"), F.concat(t["text"], F.lit(END)).alias("body"), (t["role"] == F.col("speaker")).alias("own")))
    span = "struct<start:int,end:int>"
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        one = F.struct(start.alias("start"), end.alias("end")).cast(span)
        return F.struct((end + 1).alias("at"), F.when(turn["own"], F.concat(state["spans"], F.array(one)))
                        .otherwise(state["spans"]).alias("spans"))

    return each.withColumn("rendered", rendered).select(
        "conv_id", "part", "speaker", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("rendered", lambda t: F.concat(t["head"], t["body"])), "\n").alias("text"),
        F.aggregate("rendered", nothing, add, lambda state: state["spans"]).alias("learned"))

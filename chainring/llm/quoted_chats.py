"""Chat transcripts from messages that quote each other.

Quoted lines start with one or more ">". Each is normalised, hashed and joined
to the latest earlier message of the conversation that has the line as its own.
A message that quotes another one than the message before it starts a new
branch: that branch becomes a dialogue that opens with the quoted original and
all that this one answered, back to the first message. Quotes themselves are
left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainring.llm.tables import stored

#: Turns that are written into one row; longer dialogues have several parts.
PART_TURNS = 256

_QUOTE = r"^\s*>[>\s]*"
#: Stands for the start of the branch that no quote opens.
_ROOT = -(1 << 63)


def _histories(turns: DataFrame) -> DataFrame:
    """The earlier branches that each branch goes back to, and the last turn it takes from each.

    Every round doubles the number of branches that are followed back.
    """
    opened = turns.where("turn = branch").select("conv_id", "branch", "reply_to", F.col("reply_to").alias("last"))
    paths = stored(opened.join(turns.select("conv_id", F.col("turn").alias("last"), F.col("branch").alias("via")),
                               ["conv_id", "last"])
                   .select("conv_id", "branch", "reply_to", "via", "last", F.lit(1).alias("steps")), "histories")
    reach = 1
    while True:
        further = paths.select("conv_id", F.col("branch").alias("via"), F.col("via").alias("next"),
                               F.col("last").alias("next_last"), F.col("steps").alias("more"))
        added = stored(paths.where(F.col("steps") == reach).join(further, ["conv_id", "via"]).select(
            "conv_id", "branch", "reply_to", F.col("next").alias("via"), F.col("next_last").alias("last"),
            (F.col("steps") + F.col("more")).alias("steps")), "histories")
        if added.isEmpty():
            return paths
        paths, reach = paths.union(added), 2 * reach


def chats(messages: DataFrame) -> DataFrame:
    """Dialogues of `messages` (conv_id, turn, role, text; other columns are ignored) in reply order.

    Returns per dialogue and part: conv_id, first_turn, part, reply_to (turn of
    the quoted original that the dialogue's branch answers, else null),
    n_messages and n_quoted_lines of the branch itself, and chat: the history
    and the branch, with each message written as "<|role|>", its own lines and
    "<|end|>". A part holds a range of turns; history is repeated in each
    dialogue, so long conversations with many branches grow. Quotes without an original are left out like the
    others. Messages without text of their own are written empty; repeated
    messages are written once; those without conv_id or turn are left out.
    """
    messages = messages.select("conv_id", "turn", "role", "text").where("conv_id is not null and turn is not null") \
        .distinct()
    lines = messages.select("conv_id", "turn", F.explode(F.split("text", "\n")).alias("line")) \
        .withColumn("level", F.length(F.regexp_replace(F.regexp_extract("line", _QUOTE, 0), r"\s", ""))) \
        .withColumn("plain", F.trim(F.regexp_replace(F.lower(F.regexp_replace("line", _QUOTE, "")), r"[^\p{L}\p{N}]+", " "))) \
        .where("plain <> ''").select("conv_id", "turn", "level", F.xxhash64("plain").alias("passage"),
                                     F.expr(f"turn div {PART_TURNS}").alias("part"))
    lines = stored(lines, "lines")
    # The latest original before each quote, first within a range of turns, then from the ranges before.
    own = F.max(F.when(F.col("level") == 0, F.col("turn")))
    near = Window.partitionBy("conv_id", "passage", "part").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    far = Window.partitionBy("conv_id", "passage").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = lines.groupBy("conv_id", "passage", "part").agg(own.alias("own")) \
        .select("conv_id", "passage", "part", F.max("own").over(far).alias("carried"))
    quotes = lines.withColumn("origin", own.over(near)).where("level > 0").join(ranges, ["conv_id", "passage", "part"]) \
        .withColumn("origin", F.coalesce("origin", "carried")).where("origin is not null")
    # The least nested quotes show what a message answers; of several originals, the latest.
    replies = quotes.groupBy("conv_id", "turn").agg(F.max_by("origin", F.struct(-F.col("level"), "origin")).alias("reply_to"),
                                        F.count(F.lit(1)).alias("quoted"))

    own = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~x.rlike(_QUOTE)), "\n")
    written = messages.select("conv_id", "turn", F.concat(
        F.lit("<|"), F.coalesce("role", F.lit("")), F.lit("|>\n"),
        F.trim(F.coalesce(own, F.lit("")), F.lit("\n ")), F.lit("\n<|end|>\n")).alias("message"))

    # The latest branch start up to each turn, first within a part, then from the parts before.
    turns = messages.select("conv_id", "turn").distinct().join(replies, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", F.expr(f"turn div {PART_TURNS}").alias("part"), "quoted",
        F.when(F.col("reply_to") < F.col("turn") - 1, F.struct("turn", "reply_to")).alias("start"))
    inside = Window.partitionBy("conv_id", "part").orderBy("turn")
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = turns.groupBy("conv_id", "part").agg(F.max("start").alias("start")) \
        .select("conv_id", "part", F.max("start").over(before).alias("carried"))
    start = F.coalesce("start", "carried")
    turns = stored(turns.withColumn("start", F.max("start").over(inside)).join(parts, ["conv_id", "part"]).select(
        "conv_id", "turn", "part", "quoted", F.coalesce(start["turn"], F.lit(_ROOT)).alias("branch"),
        start["reply_to"].alias("reply_to")), "turns")

    history = turns.select("conv_id", "turn", "part", F.col("branch").alias("via")) \
        .join(_histories(turns), ["conv_id", "via"]).where("turn <= last") \
        .select("conv_id", "turn", "part", F.lit(None).cast("long").alias("quoted"), "branch", "reply_to", F.lit(0).alias("own"))
    return turns.withColumn("own", F.lit(1)).unionByName(history).join(written, ["conv_id", "turn"]) \
        .groupBy("conv_id", "branch", "part", "reply_to").agg(
            F.sum("own").alias("n_messages"), F.coalesce(F.sum("quoted"), F.lit(0)).alias("n_quoted_lines"),
            F.sort_array(F.collect_list(F.struct("turn", "message"))).alias("messages")) \
        .select("conv_id", F.when(F.col("branch") == _ROOT, 0).otherwise(F.col("branch")).alias("first_turn"), "part",
                "reply_to", "n_messages", "n_quoted_lines", F.array_join("messages.message", "").alias("chat"))

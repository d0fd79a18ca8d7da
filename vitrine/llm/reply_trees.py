"""Chat formatting of reply trees, with DataFrame operations only.

Messages refer to the message that they answer.  Each path from a first message to one without
replies is a possible conversation.  Paths are followed by doubling: a self-join gives every
message its 2nd, 4th, 8th ... ancestor, so a thread of a thousand replies takes ten joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.llm.components import stored

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# Control strings of common chat templates; texts must not be able to imitate them.
CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    r"""Text without control strings: ``\b`` stands for a backslash, ``\c`` breaks a control string."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\b")), CONTROL, r"$1\\c")


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\c"), F.lit("")), F.lit("\\b"), F.lit("\\"))


def thread_replies(turns: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as reply trees, each row answering the one before.

    Rows of one turn are ordered by role and text, so repeated rows and turns stay separate messages.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select("conv_id", F.row_number().over(order).cast("long").alias("message_id"), "role", "text").withColumns(
        {"parent_id": F.when(F.col("message_id") > 1, F.col("message_id") - 1), "score": F.lit(0.0)})


def _depths(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Every message's depth and summed score from its first message on, and the tables of ancestors 1, 2, 4 ... back."""
    spark = messages.sparkSession
    known = messages.select("conv_id", F.col("message_id").alias("parent_id"), F.col("message_id").alias("up"))
    state = stored(messages.join(known, ["conv_id", "parent_id"], "left").select(
        "conv_id", "message_id", "up", F.lit(1).cast("long").alias("depth"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total")), spark)
    jumps, most = [], state.count()
    while not (climbing := state.filter("up is not null")).isEmpty():  # messages that have reached their first one rest
        if 2 ** len(jumps) > most:
            raise ValueError("the replies of a conversation form a circle")
        jumps.append(climbing.select("conv_id", "message_id", "up"))
        above = state.select("conv_id", F.col("message_id").alias("up"), F.col("up").alias("next"),
                             F.col("depth").alias("more"), F.col("total").alias("plus"))
        climbed = climbing.join(above, ["conv_id", "up"]).select(
            "conv_id", "message_id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("total") + F.col("plus")).alias("total"))
        state = stored(state.filter("up is null").union(climbed), spark)
    return state, jumps


def format_best_paths(messages: DataFrame, paths: int = 1) -> DataFrame:
    """The best paths of every reply tree, each formatted as one conversation for training.

    ``messages`` holds (conv_id, message_id, parent_id, score, role, text), message_id being unique within a
    conversation; other columns are ignored.  A message without a parent, or whose parent is missing, starts a path.
    Paths are ranked by their summed score, then by length, then by their last message_id; ``paths`` of them are kept.

    Returns (conv_id, path, score, text, loss): the path's rank from 1, the formatted conversation, and the (start, end)
    character positions of the assistant's texts, on which a model is trained.  Every turn reads
    ``<|im_start|>role, line break, text<|im_end|>, line break``; control strings in roles and texts are escaped, see
    ``read_turns``.  Null roles and texts count as empty, null scores as 0.  Rows without a conv_id or message_id are
    left out.  Replies in a circle are an error.  An empty table gives an empty result.
    """
    spark = messages.sparkSession
    messages = messages.filter("conv_id is not null and message_id is not null")
    depths, jumps = _depths(messages)
    answered = messages.filter("parent_id is not null").select("conv_id", F.col("parent_id").alias("message_id")).distinct()
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("total"), F.desc("depth"), "message_id"))
    chosen = (depths.join(answered, ["conv_id", "message_id"], "left_anti").withColumn("path", rank).filter(F.col("path") <= paths)
              .select("conv_id", "path", F.col("total").alias("path_score"), "message_id"))
    for jump in jumps:  # doubles the part of each path that is known, from its end
        above = chosen.join(jump, ["conv_id", "message_id"]).select("conv_id", "path", "path_score", F.col("up").alias("message_id"))
        chosen = stored(chosen.union(above), spark)
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("\\n"))
    turns = (chosen.join(depths.select("conv_id", "message_id", "depth"), ["conv_id", "message_id"])
             .join(messages.select("conv_id", "message_id", "role", "text"), ["conv_id", "message_id"])
             .withColumns({"head": F.concat(F.lit(OPEN), role, F.lit("\n")), "body": escape(F.coalesce("text", F.lit("")))})
             .withColumn("turn", F.concat("head", "body", F.lit(CLOSE + "\n"))))
    so_far = Window.partitionBy("conv_id", "path").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(so_far), F.lit(0)) + F.length("head")
    turns = turns.withColumn("start", start).withColumn("loss", F.when(F.col("role") == "assistant", F.struct(
        "start", (F.col("start") + F.length("body")).alias("end"))))
    return turns.groupBy("conv_id", "path").agg(
        F.first("path_score").alias("score"), F.array_sort(F.collect_list(F.struct("depth", "turn", "loss"))).alias("turns")).select(
        "conv_id", "path", "score", F.array_join("turns.turn", "").alias("text"), F.filter("turns.loss", lambda x: x.isNotNull()).alias("loss"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation as they came in: an array of (role, text)."""
    turns = F.split(text, r"<\|im_end\|>\n", -1)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda turn: F.struct(
        unescape(F.replace(F.substring_index(F.substr(turn, F.lit(len(OPEN) + 1)), "\n", 1), F.lit("\\n"), F.lit("\n"))).alias("role"),
        unescape(F.substr(turn, F.instr(turn, "\n") + 1)).alias("text")))


def read_loss_text(text: Column, loss: Column) -> Column:
    """The trained texts of a formatted conversation, unescaped and joined without a separator."""
    return F.array_join(F.transform(loss, lambda x: unescape(F.substr(text, (x["start"] + 1).cast("int"), (x["end"] - x["start"]).cast("int")))), "")

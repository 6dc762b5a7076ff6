"""Turn reply trees into training conversations.

Messages that answer one another form trees.  Each path from a root to a leaf is a
possible conversation; paths are ranked by the scores of their messages, and the chosen
ones are written out with a chat template and a mask of what the model should learn.

Paths are listed by self-joins that double their reach: a message first knows the
message it answers, then the one two above, four above and so on.  A leaf then meets
each of its ancestors exactly once.  Rounds grow with the logarithm of the longest
conversation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.llm.stored import Workspace

#: A turn is written as ``[role]text</s>``.
OPEN, CLOSE, END = "[", "]", "</s>"
#: Characters that begin or end a mark, and what stands for them inside roles and texts.
ESCAPES = (("\\", "\\e"), ("<", "\\l"), ("[", "\\b"), ("]", "\\d"))


def escape(text: Column) -> Column:
    """Make every control string inside a text ordinary; ``unescape`` gives the text back."""
    return reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), ESCAPES, text)


def unescape(text: Column) -> Column:
    return reduce(lambda t, e: F.replace(t, F.lit(e[1]), F.lit(e[0])), reversed(ESCAPES), text)


def reply_paths(messages: DataFrame) -> DataFrame:
    """All root-to-leaf paths of ``messages (conv, node, parent)``: ``(conv, leaf, node, up)``.

    ``up`` is the distance from the leaf.  A parent that does not exist makes a root.
    Replies that run in a circle have no root and no path.
    """
    work = Workspace(messages.sparkSession, "reply-paths")
    messages = work.store(messages.select("conv", "node", "parent"), "messages")
    known = messages.select("conv", F.col("node").alias("parent"))
    jumps = [work.store(messages.join(known, ["conv", "parent"], "left_semi")
                        .select("conv", "node", F.col("parent").alias("above")), "jump-0")]
    nodes = messages.count()
    while 1 << len(jumps) < 2 * nodes and not jumps[-1].isEmpty():
        j = jumps[-1]
        far = j.select("conv", F.col("node").alias("above"), F.col("above").alias("next"))
        jumps.append(work.store(j.join(far, ["conv", "above"]).select("conv", "node", F.col("next").alias("above")), f"jump-{len(jumps)}"))
    # who still has an ancestor as many steps above as there are messages runs in a circle
    circling = jumps[-1].select("conv", "node")
    answered = jumps[0].select("conv", F.col("above").alias("node"))
    leaves = messages.select("conv", "node").join(answered, ["conv", "node"], "left_anti").join(circling, ["conv", "node"], "left_anti")
    paths = leaves.select("conv", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up"))
    for k in range(len(jumps) - 2, -1, -1):
        higher = paths.join(jumps[k], ["conv", "node"]).select("conv", "leaf", F.col("above").alias("node"), (F.col("up") + (1 << k)).alias("up"))
        paths = work.store(paths.unionByName(higher), f"paths-{k}")
    return paths


def format_conversations(messages: DataFrame, paths_per_tree: int | None = None, learn_role: str = "assistant") -> DataFrame:
    """Write out the best paths of every reply tree, one row each.

    ``messages`` has the columns ``conv``, ``node`` (unique within ``conv``), ``parent``,
    ``role``, ``text`` and ``score``.  Paths are ranked by the mean score of their messages
    (null counts as 0), then by length and leaf; ``paths_per_tree`` keeps that many per
    conversation, or all.  Returns ``conv``, ``leaf``, ``rank``, ``formatted`` and ``learn``,
    the spans of ``formatted`` (start and length in characters) that hold the texts of
    ``learn_role``.  Null roles and texts count as empty; messages with a null ``conv``
    form one conversation, whose ``conv`` is null.
    """
    # a null inside a struct equals another one, also in a join
    messages = messages.withColumn("conv", F.struct("conv"))
    turn = F.concat(F.lit(OPEN), escape(F.coalesce("role", F.lit(""))), F.lit(CLOSE))
    shown = messages.select("conv", "node", F.coalesce("score", F.lit(0.0)).alias("score"),
                            F.struct(turn.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"),
                                     F.coalesce(F.col("role") == learn_role, F.lit(False)).alias("learn")).alias("turn"))
    chosen = reply_paths(messages)
    if paths_per_tree is not None:
        means = (chosen.join(shown.select("conv", "node", "score"), ["conv", "node"]).groupBy("conv", "leaf")
                 .agg(F.avg("score").alias("mean"), F.count("*").alias("length")))
        order = Window.partitionBy("conv").orderBy(F.desc("mean"), F.desc("length"), "leaf")
        best = means.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= paths_per_tree)
        chosen = chosen.join(best.select("conv", "leaf", "rank"), ["conv", "leaf"])
    else:
        chosen = chosen.withColumn("rank", F.lit(None).cast("int"))
    path = Window.partitionBy("conv", "leaf").orderBy(F.desc("up"))
    written = F.concat("turn.head", "turn.body", F.lit(END))
    end = F.sum(F.length(written)).over(path)
    turns = chosen.join(shown, ["conv", "node"]).select("conv", "leaf", "rank", "up", written.alias("written"), F.when(F.col("turn.learn"), F.struct(
        (end - len(END) - F.length("turn.body")).cast("int").alias("start"), F.length("turn.body").alias("length"))).alias("span"))
    joined = (turns.groupBy("conv", "leaf", "rank")
              .agg(F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("at"), "written"))).alias("turns"),
                   F.sort_array(F.collect_list("span")).alias("learn")))
    return joined.select("conv.conv", "leaf", "rank", F.array_join("turns.written", "").alias("formatted"), "learn")


def conversation_messages(conversations: DataFrame) -> DataFrame:
    """Plain conversations ``(conv_id, turn, role, text)`` as reply trees with one path: each turn answers the one before.

    Rows with equal turns stand in the order of role and text, null turns first; repeated rows are turns of their own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("node"))
    return placed.select(F.col("conv_id").alias("conv"), "node", (F.col("node") - 1).alias("parent"), "role", "text",
                         F.lit(None).cast("double").alias("score"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Turns ``(role, text)`` and the learnt texts, taken back out of the written form."""
    pieces = F.split("formatted", END, -1)
    turns = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(OPEN) + 1)), CLOSE, 1)).alias("role"),
        unescape(F.substr(t, F.locate(CLOSE, t) + len(CLOSE))).alias("text")))
    learnt = F.transform("learn", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["length"])))
    return formatted.select("*", turns.alias("turns"), learnt.alias("learnt"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and return counts and digests of what came out."""
    back = read_conversations(format_conversations(conversation_messages(conversations)))
    learnt = F.array_join("learnt", "")
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(F.col("conv").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))

"""Reply trees to training conversations, with built-in functions only.

A reply tree holds messages that answer each other. Every path from its root
to a leaf is one possible conversation. The paths are found by self-joins that
double their reach each time, ranked by the score of their messages, and the
chosen ones are written in a chat template together with the places of the
text that a model should learn to write.

Template, per turn: ``<|im_start|>ROLE<|im_sep|>TEXT<|im_end|>``. Control
strings inside roles and texts get a backslash after their first character
(``<|`` becomes ``<\\|``, and ``<\\|`` becomes ``<\\\\|``), which ``unescaped``
takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm.storage import stored

TURN_START, TEXT_START, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: How control strings of this and other common chat templates go on after their first character, < or [.
CONTROL_REST = r"(\||/?s>|</?SYS>>|/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_REST, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_REST, r"$1$2$3")


def thread_as_tree(turns: DataFrame) -> DataFrame:
    """Messages of plain threads (conv_id, turn, role, text): each answers the one before it.

    Turns without a number come first; rows with the same number follow each
    other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("message_id"), "role", "text"
    ).selectExpr("tree_id", "message_id", "nullif(message_id - 1, 0) parent_id", "role", "text", "0D score")


def leaf_paths(messages: DataFrame) -> DataFrame:
    """One row per leaf and message on its path: leaf, node, steps (0 at the leaf).

    ``messages``: node, parent. A parent that isn't there makes its answer a
    root. Messages that answer each other in a circle have no root; they and
    what hangs on them are on no path.
    """
    known = messages.select(F.col("node").alias("parent"))
    jump = stored(messages.join(known, "parent", "left_semi").select("node", F.col("parent").alias("up")), "reply-jumps")
    leaves = messages.select("node").join(jump.select(F.col("up").alias("node")), "node", "left_anti")
    jumps, left = [], jump.count()
    while left:
        jumps.append(jump)
        jump = stored(jump.join(jump.select(F.col("node").alias("up"), F.col("up").alias("next")), "up").select("node", F.col("next").alias("up")), "reply-jumps")
        before, left = left, jump.count()
        if left == before:  # each doubling ends some rooted path, so only circles are left
            leaves = leaves.join(jump, "node", "left_anti")
            break
    paths = leaves.select(F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("steps"))
    for k, jump in enumerate(jumps):
        further = paths.join(jump, "node").select("leaf", F.col("up").alias("node"), (F.col("steps") + 2**k).alias("steps"))
        paths = paths.unionByName(stored(further, "reply-paths"))
    return paths


def format_conversations(messages: DataFrame, branches: int = 1, learn_role: str = "assistant") -> DataFrame:
    """The best ``branches`` conversations of every reply tree in the chat template.

    ``messages``: tree_id, message_id, parent_id, role, text, score; other
    columns are ignored. Branches rank by their mean score, ties by the
    smallest last message. Returns tree_id, leaf_id, branch (1 is the best),
    n_turns, text and loss_spans, the (start, length) in code points of each
    text written by ``learn_role``.

    Null texts and roles are empty, null scores 0. Of rows that share tree and
    message id the smallest by parent, role, text and score counts, so repeated
    rows change nothing. Null tree and message ids are ordinary ids.
    """
    row = F.struct("parent_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score"))
    key = lambda id_col: F.struct(F.col("tree_id").alias("tree"), F.col(id_col).alias("message"))
    one = stored(
        messages.groupBy("tree_id", "message_id").agg(F.min(row).alias("row")).select("tree_id", "message_id", "row.*")
        .select(key("message_id").alias("node"), F.when(F.col("parent_id").isNotNull(), key("parent_id")).alias("parent"), "role", "text", "score"),
        "reply-messages",
    )
    paths = stored(leaf_paths(one), "reply-paths")
    best = Window.partitionBy("leaf.tree").orderBy(F.desc("score"), "leaf.message")
    chosen = (
        paths.join(one.select("node", "score"), "node").groupBy("leaf").agg(F.avg("score").alias("score"))
        .withColumn("branch", F.row_number().over(best)).filter(F.col("branch") <= branches)
    )
    head = F.concat(F.lit(TURN_START), escaped(F.col("role")), F.lit(TEXT_START))
    turns = (
        paths.join(chosen.select("leaf", "branch"), "leaf").join(one, "node")
        .select("leaf", "branch", "steps", "role", head.alias("head"), escaped(F.col("text")).alias("body"))
        .withColumn("piece", F.concat("head", "body", F.lit(TURN_END)))
    )
    in_order = Window.partitionBy("leaf").orderBy(F.desc("steps"))
    start = F.sum(F.length("piece")).over(in_order) - F.length("piece") + F.length("head")
    span = F.when(F.col("role") == learn_role, F.struct(start.alias("start"), F.length("body").cast("long").alias("length")))
    return (
        turns.select("leaf", "branch", F.struct((-F.col("steps")).alias("at"), "piece", span.alias("span")).alias("turn"))
        .groupBy("leaf", "branch").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select(
            F.col("leaf.tree").alias("tree_id"),
            F.col("leaf.message").alias("leaf_id"),
            "branch",
            F.size("turns").cast("long").alias("n_turns"),
            F.array_join("turns.piece", "").alias("text"),
            F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
        )
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    quoted = lambda s: s.replace("|", "\\|")
    pieces = F.filter(F.split(text, quoted(TURN_START)), lambda p, i: i > 0)
    parts = lambda p: F.split(F.substring(p, F.lit(1), F.length(p) - len(TURN_END)), quoted(TEXT_START))
    return F.transform(pieces, lambda p: F.struct(unescaped(parts(p)[0]).alias("role"), unescaped(parts(p)[1]).alias("text")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, all taken from the written text.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed
    of each turn), loss_chars and loss_sha256 (the text to learn),
    formatted_chars.
    """
    learned = F.array_join(
        F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("text"), s["start"] + 1, s["length"]))), ""
    )
    read = formatted.select("tree_id", "text", read_turns(F.col("text")).alias("turns"), learned.alias("learned"))
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(all_turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )

"""Reply trees formatted as training conversations, with a loss mask.

Messages reply to one another and so form trees. A conversation is one path from
a root to a leaf. Paths are found by iterated self-joins that double their reach
each time, so a thread of n messages takes about log2(n) joins. Branches are
ranked by the sum of their messages' scores, and the chosen paths are formatted
as text. Everything is a DataFrame expression.

The template marks each turn as ``<|turn|>role<|says|>text<|end|>``. Control
strings inside roles and texts, those of other common templates included, get a
backslash after their first character (and one more if they have some already),
which reading back takes away again.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanscope.session import checkpoint_root

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
CONTROL = (TURN, SAYS, END, "<s>", "</s>", "[INST]", "[/INST]", "<|startoftext|>", "<|endoftext|>")

_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL)
_PLAIN = rf"([<\[])(\\*)({_TAILS})"
_ESCAPED = rf"([<\[])\\(\\*)({_TAILS})"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def reply_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The ``per_tree`` best branches of each tree: ``tree, leaf, branch_score, node, height``.

    ``messages`` has ``tree, node, parent, score``; ``node`` is unique, and a
    parent that is null or missing makes its child a root. There is one row per
    message of a chosen path, ``height`` counted from the leaf. Branches with
    equal scores rank by leaf. Messages that reply to each other in a circle, and
    replies to those, have no root and so are on no path.
    """
    checkpoint_root(messages.sparkSession)
    links = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("gain"))
    known = links.select(F.col("node").alias("parent"), F.lit(True).alias("_known"))
    jump = (
        links.join(known, "parent", "left")
        .select("tree", "node", F.when(F.col("_known"), F.col("parent")).alias("up"), "gain")
        .checkpoint()
    )
    jumps, rooted, before = [], [], None
    while True:  # after turn k, ``up`` is 2**k messages above ``node`` and ``gain`` sums those between
        # Messages whose jump has passed the root are settled and take no further part but as targets.
        rooted.append(jump.filter(F.col("up").isNull()))
        reach = jump.filter(F.col("up").isNotNull())
        # Each turn settles at least the nearest message below a root. If none was, only circles are left.
        left = reach.count()
        if left in (0, before):
            break
        before = left
        jumps.append(reach.select("node", "up"))
        above = reduce(DataFrame.unionByName, rooted, reach).select(
            F.col("node").alias("up"), F.col("up").alias("_up"), F.col("gain").alias("_gain")
        )
        jump = (
            reach.join(above, "up")
            .select("tree", "node", F.col("_up").alias("up"), (F.col("gain") + F.col("_gain")).alias("gain"))
            .checkpoint()
        )

    replied = links.select(F.col("parent").alias("node")).filter(F.col("node").isNotNull())
    best = Window.partitionBy("tree").orderBy(F.desc("gain"), "node")
    paths = (
        reduce(DataFrame.unionByName, rooted)
        .join(replied, "node", "left_anti")
        .withColumn("_rank", F.row_number().over(best))
        .filter(F.col("_rank") <= per_tree)
        .select("tree", F.col("node").alias("leaf"), F.col("gain").alias("branch_score"), "node", F.lit(0).alias("height"))
    )
    for k, reach in enumerate(jumps):
        higher = paths.join(reach, "node").select(
            "tree", "leaf", "branch_score", F.col("up").alias("node"), (F.col("height") + (1 << k)).alias("height")
        )
        paths = paths.unionByName(higher).checkpoint()
    return paths


def format_paths(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per path: ``tree, leaf, branch_score, n_turns, formatted, loss_spans``.

    ``loss_spans`` lists the (start, length) of each assistant text in
    ``formatted``, in characters, the only text that a loss should count. A null
    role or text is empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = messages.select(
        "node",
        (role == "assistant").alias("_learn"),
        F.concat(F.lit(TURN), escape(role), F.lit(SAYS)).alias("_head"),
        escape(text).alias("_text"),
    )
    in_order = Window.partitionBy("tree", "leaf").orderBy(F.desc("height"))
    turns = (
        paths.join(said, "node")
        .withColumn("_piece", F.concat("_head", "_text", F.lit(END)))
        .withColumn("_stop", F.sum(F.length("_piece")).over(in_order))
    )
    start = F.col("_stop") - F.length(F.lit(END)) - F.length("_text")
    span = F.when(F.col("_learn"), F.struct(start.alias("start"), F.length("_text").alias("length")))
    whole = turns.groupBy("tree", "leaf").agg(
        F.first("branch_score").alias("branch_score"),
        F.sort_array(F.collect_list(F.struct("_stop", "_piece", span.alias("_span")))).alias("_turns"),
    )
    return whole.select(
        "tree",
        "leaf",
        "branch_score",
        F.size("_turns").cast("bigint").alias("n_turns"),
        F.array_join(F.col("_turns._piece"), "").alias("formatted"),
        F.filter(F.col("_turns._span"), lambda s: s.isNotNull()).alias("loss_spans"),
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations (``conv_id, turn, role, text``) as formatted text, one row each.

    Each message replies to the one of the turn before it. Rows of equal turn
    follow by role and text, rows without a turn come last, and rows without a
    ``conv_id`` form one conversation. An empty table gives an empty result.
    """
    checkpoint_root(conversations.sparkSession)
    by_turn = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    numbered = conversations.select(
        "conv_id", "role", "text", F.row_number().over(by_turn).alias("_at")
    ).checkpoint()
    messages = numbered.select(
        F.col("conv_id").alias("tree"),
        F.struct("conv_id", "_at").alias("node"),
        F.when(F.col("_at") > 1, F.struct("conv_id", (F.col("_at") - 1).alias("_at"))).alias("parent"),
        F.lit(0.0).alias("score"),
        "role",
        "text",
    )
    return format_paths(reply_paths(messages), messages).withColumnRenamed("tree", "conv_id").drop("leaf")


def read_back(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns`` (array of role and text) and ``loss_text``, from the text alone."""
    pieces = F.split("formatted", re.escape(END))
    parts = F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda piece: F.split(piece, re.escape(SAYS))
    )
    turns = F.transform(
        parts,
        lambda p: F.struct(
            unescape(F.substr(p[0], F.lit(len(TURN) + 1))).alias("role"), unescape(p[1]).alias("text")
        ),
    )
    learned = F.transform(
        "loss_spans",
        lambda s: unescape(F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))),
    )
    return formatted.withColumn("turns", turns).withColumn("loss_text", F.array_join(learned, ""))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of what formatted conversations say when read back.

    ``conv_id, n_turns, turns_sha256`` (role, newline, text, newline per turn),
    ``loss_chars, loss_sha256`` (all text under the loss mask) and
    ``formatted_chars``.
    """
    line = F.lit("\n")
    return read_back(formatted).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(
            F.array_join(F.transform("turns", lambda t: F.concat(t["role"], line, t["text"], line)), ""), 256
        ).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )

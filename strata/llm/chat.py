"""Formats reply trees as training conversations.

Messages point to the message they answer. Self-joins that double their reach
each time find every message's root, and with it the score of each branch; the
best branches of a tree are then laid out from root to leaf and written as one
text each, together with the spans that a loss is to be computed on.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A turn is OPEN role MIDDLE text CLOSE.
OPEN, MIDDLE, CLOSE = "<|turn|>", "<|text|>", "</s>"
#: Strings with a meaning to this template or to common chat models. Inside
#: texts they get a backslash after their first character; a backslash already
#: there gets one more, so the text can be read back exactly.
CONTROLS = (OPEN, MIDDLE, CLOSE, "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
_AFTER_FIRST = "|".join(re.escape(control[1:]) for control in CONTROLS)


def escaped(text: Column) -> Column:
    """The text without control strings."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_AFTER_FIRST})", r"$1\\$2")


def unescaped(text: Column) -> Column:
    """Undoes ``escaped``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_AFTER_FIRST})", "$1$2")


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Root-to-leaf paths of the ``branches`` best leaves of every tree.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``,
    ``text`` and ``score``. A branch ranks by its total score (null counts as
    0), then its length, then the smallest leaf. A message whose parent is null
    or missing is a root; messages that answer each other in a circle have no
    root and are left out. Of rows with equal tree and message ids, the
    smallest one counts. Returns ``tree_id``, ``leaf_id``, ``branch`` (from 1),
    ``position`` (from the leaf, 0), ``role`` and ``text``.
    """
    content = F.struct("parent_id", F.coalesce("score", F.lit(0)).cast("double").alias("score"), "role", "text")
    nodes = messages.select(F.struct("tree_id", "message_id").alias("node"), content.alias("m")).groupBy("node").agg(F.min("m").alias("m"))
    nodes = nodes.select("node", F.when(F.col("m.parent_id").isNotNull(), F.struct("node.tree_id", "m.parent_id")).alias("up"), "m.*").checkpoint()
    parents = nodes.select(F.col("node").alias("above"))
    reach = (
        nodes.join(parents, F.col("up") == F.col("above"), "left")
        .select("node", F.col("above").alias("up"), "score", F.lit(1).cast("long").alias("length"))
        .checkpoint()
    )
    reaches, waiting = [], None
    while True:
        reaches.append(reach)
        left = reach.filter("up IS NOT NULL").count()
        if left == waiting or not left:
            break
        waiting = left
        above = reach.select(
            F.col("node").alias("above"), F.col("up").alias("next"), F.col("score").alias("more"), F.col("length").alias("further")
        )
        further = reach.join(above, F.col("up") == F.col("above")).select(
            "node", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"), (F.col("length") + F.col("further")).alias("length")
        )
        reach = reach.filter("up IS NULL").unionByName(further).checkpoint()
    answered = nodes.filter("up IS NOT NULL").select("up").distinct()
    leaves = reach.filter("up IS NULL").join(answered.withColumnRenamed("up", "node"), "node", "left_anti")
    best = Window.partitionBy("node.tree_id").orderBy(F.desc("score"), F.desc("length"), "node.message_id")
    chosen = leaves.withColumn("branch", F.row_number().over(best)).filter(F.col("branch") <= branches)
    path = chosen.select(F.col("node").alias("leaf"), "branch", "node", F.lit(0).cast("long").alias("position"))
    for power in reversed(range(len(reaches) - 1)):  # every distance is a sum of powers of two in one way
        step = reaches[power].filter("up IS NOT NULL").select("node", "up")
        path = path.unionByName(
            path.join(step, "node").select("leaf", "branch", F.col("up").alias("node"), (F.col("position") + (1 << power)).alias("position"))
        ).checkpoint()  # used twice in the next turn: without this the plan would double each time
    return path.join(nodes.select("node", "role", "text"), "node").select(
        F.col("leaf.tree_id").alias("tree_id"), F.col("leaf.message_id").alias("leaf_id"), "branch", "position", "role", "text"
    )


def formatted(paths: DataFrame, learn: str = "assistant") -> DataFrame:
    """One text per branch of ``best_branches``: ``tree_id``, ``branch``,
    ``formatted`` and ``loss_spans``, the code point spans (``start``, ``end``
    exclusive) of the texts of role ``learn``. Null roles and texts are empty."""
    branch = Window.partitionBy("tree_id", "branch").orderBy(F.desc("position"))
    head = F.concat(F.lit(OPEN), escaped(F.coalesce("role", F.lit(""))), F.lit(MIDDLE))
    turns = (
        paths.withColumn("_head", head)
        .withColumn("_body", escaped(F.coalesce("text", F.lit(""))))
        .withColumn("_end", F.sum(F.length("_head") + F.length("_body") + len(CLOSE)).over(branch) - len(CLOSE))
        .withColumn("_span", F.when(F.col("role") == learn, F.struct((F.col("_end") - F.length("_body")).alias("start"), F.col("_end").alias("end"))))
        .withColumn("_turn", F.struct(-F.col("position"), F.concat("_head", "_body", F.lit(CLOSE)).alias("turn")))
    )
    return turns.groupBy("tree_id", "branch").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("_turn")), lambda t: t["turn"]), "").alias("formatted"),
        F.array_sort(F.collect_list("_span")).alias("loss_spans"),
    )


def turns_of(text: Column) -> Column:
    """Reads ``role`` and ``text`` of every turn back from a formatted text."""
    turns = F.split(text, re.escape(CLOSE))
    return F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda turn: F.struct(
            unescaped(F.substring_index(F.substring_index(turn, MIDDLE, 1), OPEN, -1)).alias("role"),
            unescaped(F.substring_index(turn, MIDDLE, -1)).alias("text"),
        ),
    )


def learned_text(text: Column, spans: Column) -> Column:
    """The original text under the loss spans of a formatted text, joined."""
    parts = F.transform(spans, lambda s: unescaped(F.substring(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return F.array_join(parts, "")


def linear_messages(conversations: DataFrame) -> DataFrame:
    """Messages of conversations without branches: each turn answers the one
    before. Turns with equal numbers follow each other by role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select(F.col("conv_id").alias("tree_id"), "role", "text", F.row_number().over(order).alias("message_id"))
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return numbered.withColumn("parent_id", parent).withColumn("score", F.lit(0.0))

"""Format reply trees as chat conversations for training.

A tree of messages holds one conversation per leaf: the path from the root to it.
Self-joins find the paths: each round doubles the distance that every
message's link reaches, so long threads need few rounds. Paths are ranked by the scores
of their messages, and each chosen one becomes a text with its turns marked
and the assistant's words listed as the part to learn from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.settings import cut_lineage

#: Strings with a meaning in the format. Inside roles and texts a backslash after their first character breaks them.
CONTROL = ("</s>", "<s>", "[INST]", "[/INST]")
TURN = "<s>[INST]{role}[/INST]{text}</s>"
_IN_TEXT = re.compile("|".join(re.escape(c) for c in CONTROL))
_TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """The text without any control string; ``unescape`` gives it back."""
    return _IN_TEXT.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[int], list[int]]:
    """A conversation as one text, and where the assistant's words start and stop in it."""
    parts, starts, stops, at = [], [], [], 0
    for role, text in turns:
        part = TURN.format(role=escape(role), text=(text := escape(text)))
        if role == "assistant":
            stops.append(at + len(part) - len("</s>"))
            starts.append(stops[-1] - len(text))
        parts.append(part)
        at += len(part)
    return "".join(parts), starts, stops


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every root-to-leaf path: one row per message on it.

    ``messages`` has ``message_id`` and ``parent_id`` of one type. Returns ``leaf_id``, ``message_id`` and
    ``above_leaf``, its distance from the leaf. A message whose parent is null or missing
    starts a tree. Messages without an id, and replies that loop back to themselves, are on no path; repeated ids count once.
    """
    nodes = messages.select("message_id", "parent_id").where("message_id IS NOT NULL").dropDuplicates(["message_id"])
    known = nodes.select(F.col("message_id").alias("known"))
    links = cut_lineage(nodes.join(known, F.col("parent_id") == F.col("known"), "left").select("message_id", F.col("known").alias("up")))
    leaves = links.select(F.col("message_id").alias("leaf_id")).join(links.select("up"), F.col("leaf_id") == F.col("up"), "left_anti")
    paths = cut_lineage(leaves.select("leaf_id", F.col("leaf_id").alias("message_id"), F.lit(0).alias("above_leaf")))
    jumps, reach, most = links, 1, links.count()
    roots = links.where("up IS NULL").select("message_id")
    while reach <= most and not (jumps := jumps.where("up IS NOT NULL")).isEmpty():
        higher = paths.join(jumps, "message_id").select("leaf_id", F.col("up").alias("message_id"), (F.col("above_leaf") + reach).alias("above_leaf"))
        paths = cut_lineage(paths.unionByName(higher))
        further = jumps.select(F.col("message_id").alias("up"), F.col("up").alias("next"))
        jumps = cut_lineage(jumps.join(further, "up").select("message_id", F.col("next").alias("up")))
        reach *= 2
    rooted = paths.join(roots, "message_id").select("leaf_id").distinct()
    return paths.join(rooted, "leaf_id")


def _format(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        made = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in rows["turns"]]
        rows = rows.drop(columns="turns")
        for i, name in enumerate(("text", "loss_starts", "loss_stops")):
            rows[name] = pd.Series([m[i] for m in made], index=rows.index, dtype=object)
        yield rows


def format_reply_trees(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """One conversation per chosen root-to-leaf path of each reply tree.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id`` (strings), ``role``, ``text`` and ``score``. Paths rank by the
    sum of their scores, then by leaf; the first ``branches`` of each tree are formatted (default: all).
    Returns ``tree_id`` and ``leaf_id``, ``branch`` (rank from 1), ``text``, and ``loss_starts`` and
    ``loss_stops``, the code points of the assistant's words. Null roles and texts are empty and null scores 0. An
    empty table gives no rows; other columns are ignored.
    """
    content = messages.dropDuplicates(["message_id"]).select("tree_id", "message_id", F.coalesce("score", F.lit(0)).alias("score"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    turn = F.struct((-F.col("above_leaf")).alias("place"), "role", "text")
    paths = reply_paths(messages).join(content, "message_id").groupBy("tree_id", "leaf_id").agg(F.sum("score").alias("score"), F.array_sort(F.collect_list(turn)).alias("turns"))
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id"))
    chosen = paths.withColumn("branch", rank).where(F.lit(True) if branches is None else F.col("branch") <= branches)
    schema = messages.select("tree_id", F.lit("").alias("leaf_id"), F.lit(1).alias("branch"), F.lit("").alias("text"), *[F.array(F.lit(1)).alias(c) for c in ("loss_starts", "loss_stops")]).schema
    return chosen.select("tree_id", "leaf_id", "branch", "turns").mapInPandas(_format, schema)


def linear_threads(conversations: DataFrame) -> DataFrame:
    """Turn-by-turn conversations (``conv_id``, ``turn``, ``role``, ``text``) as reply trees with one branch.

    Each row answers the one before it by ``turn``, nulls last; rows of one turn follow by role, the user's first, and text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), F.col("role").desc_nulls_last(), "text")
    rows = conversations.withColumn("place", F.row_number().over(order))
    at = F.col("place")
    parent = F.when(at > 1, F.concat_ws(":", "conv_id", at - 1))
    return rows.select(F.col("conv_id").alias("tree_id"), F.concat_ws(":", "conv_id", at).alias("message_id"), parent.alias("parent_id"), "role", "text", F.lit(0).alias("score"))

"""Format the best branches of reply trees as conversations, with a mask of what a model learns to say.

A turn is written as ``<turn role>``, its text and ``</turn>`` on lines of their
own.  Where a text itself holds the start of such a mark, or a backslash, one
backslash goes before it, so that every text can be read back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmart.llm.tables import stored

END = "\n</turn>\n"
TREE = ["tree", "id"]


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(</?turn|\\)", r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(</?turn|\\)", "$1")


def _jumps(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Self-joins that double the distance: per step, each message's ancestor 1, 2, 4, ... replies up.

    Also returns each message's ``depth`` and total ``score`` from the root, for
    messages that have one.
    """
    known = messages.select("tree", F.col("id").alias("parent"))
    up = messages.join(known.withColumn("_found", F.lit(True)), ["tree", "parent"], "left").select(
        *TREE, F.when(F.col("_found"), F.col("parent")).alias("up"), F.lit(1).cast("long").alias("depth"), "score")
    steps = [stored(up, "replies")]
    most = steps[0].count()
    while steps[-1].where("up is not null").limit(1).count() and 2 ** (len(steps) - 1) <= most:
        last = steps[-1]
        above = last.select("tree", F.col("id").alias("up"), F.col("up").alias("_up"),
                            F.col("depth").alias("_depth"), F.col("score").alias("_score"))
        moved = last.where("up is not null").join(above, ["tree", "up"], "left").select(
            *TREE, F.col("_up").alias("up"), (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
            (F.col("score") + F.coalesce("_score", F.lit(0.0))).alias("score"))
        steps.append(stored(moved.union(last.where("up is null").select(moved.columns)), "replies"))
    return steps[:-1], steps[-1].where("up is null")


def _one_each(messages: DataFrame, columns: list[str]) -> DataFrame:
    """One row per tree and id, the first in order of ``columns``; a repeated message would multiply with every reply."""
    first = F.min(F.struct(*[c for c in columns if c not in TREE])).alias("first")
    return messages.where("tree is not null and id is not null").groupBy(*TREE).agg(first).select(*TREE, "first.*")


def best_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Root-to-leaf paths of reply trees, the ``branches`` best of each tree (None: all).

    ``messages`` has ``tree, id, parent, score``.  Of rows that share a tree and
    id, the one with the smallest parent, then score counts.
    Branches rank by the mean score of their messages, ties by the leaf's id; a
    null score counts as 0.  A message whose parent is null or missing is a root.
    Messages whose parents form a circle have no root and are on no path.
    Returns ``tree, leaf, branch`` (rank from 1), ``id`` and ``depth`` (from 1).
    """
    return _paths(_one_each(messages, ["parent", "score"]), branches)


def _paths(messages: DataFrame, branches: int | None) -> DataFrame:
    """``best_paths`` of messages whose tree and id are unique."""
    messages = messages.where("tree is not null and id is not null").select(
        "tree", "id", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    jumps, totals = _jumps(messages)
    parents = messages.select("tree", F.col("parent").alias("id")).where("id is not null").distinct()
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("score") / F.col("depth")), "id")
    leaves = totals.join(parents, TREE, "left_anti").withColumn("branch", F.row_number().over(best))
    if branches is not None:
        leaves = leaves.where(F.col("branch") <= branches)
    path = leaves.select("tree", F.col("id").alias("leaf"), "branch", "id")
    for jump in reversed(jumps):  # each row gives itself and its ancestor that many replies up, so the plan grows by one join
        both = F.filter(F.array("id", "up"), lambda i: i.isNotNull())
        path = path.join(jump.select(*TREE, "up"), TREE, "left").select("tree", "leaf", "branch", F.explode(both).alias("id"))
    return path.join(totals.select(*TREE, "depth"), TREE)


def format_trees(messages: DataFrame, branches: int | None = 1, learned: str = "assistant") -> DataFrame:
    """Write each chosen branch of ``tree, id, parent, score, role, text`` as one conversation.

    Returns ``tree, leaf, branch, text`` and ``loss``: start (from 1) and length,
    in characters, of every text whose role is ``learned``.  Null texts and roles
    are empty.  Of rows that share a tree and id, the one with the smallest
    parent, then score, role and text counts.  Other columns are ignored.
    """
    return _formatted(_one_each(messages, ["parent", "score", "role", "text"]), branches, learned)


def _formatted(messages: DataFrame, branches: int | None = 1, learned: str = "assistant") -> DataFrame:
    """``format_trees`` of messages whose tree and id are unique."""
    role = F.url_encode(F.coalesce(F.col("role").cast("string"), F.lit("")))
    head = F.concat(F.lit("<turn "), role, F.lit(">\n"))
    body = escaped(F.coalesce("text", F.lit("")))
    turns = messages.select(*TREE, head.alias("head"), body.alias("body"), F.coalesce(F.col("role") == learned, F.lit(False)).alias("learn"))
    path = _paths(messages, branches).join(turns, TREE)
    before = Window.partitionBy("tree", "leaf").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    sizes = F.length("head") + F.length("body") + len(END)
    start = F.coalesce(F.sum(sizes).over(before), F.lit(0)) + F.length("head") + 1
    rows = path.withColumn("span", F.struct(start.alias("start"), F.length("body").cast("long").alias("length")))
    turn = F.struct("depth", F.concat("head", "body", F.lit(END)).alias("turn"), "learn", "span")
    found = rows.groupBy("tree", "leaf", "branch").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return found.select("tree", "leaf", "branch", F.array_join("turns.turn", "").alias("text"),
                        F.transform(F.filter("turns", lambda t: t.learn), lambda t: t.span).alias("loss"))


def turns_of(text: Column) -> Column:
    """Read a formatted conversation back into an array of ``role, text``."""
    parts = F.filter(F.split(text, END), lambda t, i: i < F.size(F.split(text, END)) - 1)
    return F.transform(parts, lambda t: F.struct(
        F.url_decode(F.regexp_extract(t, r"^<turn ([^>]*)>\n", 1)).alias("role"),
        unescaped(F.regexp_replace(t, r"^<turn [^>]*>\n", "")).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (``conv_id, turn, role, text``), write them, and digest what is read back.

    Rows of a conversation reply to one another in order of turn (null turns
    first; ties by role, then text).  Returns ``conv_id, n_turns, turns_sha256``
    over role and text lines, ``loss_chars, loss_sha256`` over the learned texts,
    and ``formatted_chars``.  Rows without a conv_id are left out.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = stored(conversations.select(
        F.col("conv_id").alias("tree"), F.row_number().over(order).cast("long").alias("id"), "role", "text"), "messages")
    messages = messages.withColumns({"parent": F.when(F.col("id") > 1, F.col("id") - 1), "score": F.lit(0.0)})
    written = stored(_formatted(messages), "conversations").withColumn("turns", turns_of(F.col("text")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss", lambda s: unescaped(F.substring(F.col("text"), s.start.cast("int"), s.length.cast("int")))), "")
    return written.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))

"""Training texts from reply trees: every root-to-leaf path becomes one formatted conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.session import cut_lineage

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|br|>"


def escape(text: Column) -> Column:
    """A text without control strings: ``<|`` gets a backslash between, ``<\\|`` a second one."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def linear_replies(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """Conversations stored as numbered turns, as trees in which each turn answers the one before.

    Turns with the same number follow each other by role and text; NULLs come first.
    """
    order = Window.partitionBy(conversation).orderBy(turn, role, text)
    return turns.select(
        F.col(conversation).alias("tree_id"), F.row_number().over(order).cast("long").alias("message_id"),
        role, text, F.lit(0.0).alias("score")).withColumn(
        "parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1))


def reply_paths(messages: DataFrame) -> DataFrame:
    """The messages on the way from every leaf to its root: tree_id, leaf_id, message_id, and
    ``up``, the steps from the leaf.

    Each round joins the paths with links twice as long as before, so a tree of depth n takes
    log2(n) rounds. A message whose parent is missing is a root. Messages that lead back to
    themselves have no root; they and their replies are left out.
    """
    ids = messages.select("tree_id", "message_id")
    links = messages.select("tree_id", "message_id", F.col("parent_id").alias("above")).join(
        ids.select("tree_id", F.col("message_id").alias("above")), ["tree_id", "above"], "left_semi")
    links = cut_lineage(links.select("tree_id", "message_id", "above"))
    answered = links.select("tree_id", F.col("above").alias("message_id"))
    paths = ids.join(answered, ["tree_id", "message_id"], "left_anti").select(
        "tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).alias("up"))
    step, most = 1, None
    while left := links.count():
        most = most or left
        if step > most:  # deeper than there are messages: only circles are left
            return paths.join(links.select("tree_id", F.col("message_id").alias("leaf_id")),
                              ["tree_id", "leaf_id"], "left_anti")
        further = paths.join(links, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("above").alias("message_id"), (F.col("up") + step).alias("up"))
        paths = cut_lineage(paths.unionByName(further))
        links = cut_lineage(links.join(links.select("tree_id", F.col("message_id").alias("above"),
                                                    F.col("above").alias("top")), ["tree_id", "above"])
                            .select("tree_id", "message_id", F.col("top").alias("above")))
        step *= 2
    return paths


def format_conversations(messages: DataFrame, branches: int | None = None, trained_role: str = "assistant") -> DataFrame:
    """One conversation for every root-to-leaf path of every reply tree.

    ``messages`` has tree_id, message_id (unique in its tree), parent_id (NULL at the root),
    role, text and score. The branches of a tree are ranked by the mean score of their
    messages, the highest first, then by leaf; NULL scores count as 0. ``branches`` keeps the
    best so many of each tree, all by default. Other columns are ignored.

    Returns tree_id, leaf_id, branch (its rank), score, formatted and loss_spans. ``formatted``
    marks each turn as ``<|im_start|>role``, a line break, the text and ``<|im_end|>``; control
    strings inside roles and texts are escaped, which ``read_turns`` and ``trained_text`` undo.
    ``loss_spans`` are the character ranges [start, end) of the texts of ``trained_role``. NULL
    roles and texts are empty. A tree without a leaf (no rows, or only circles) gives no rows.
    """
    paths = reply_paths(messages)
    turns = paths.join(messages.select("tree_id", "message_id", "role", "text", "score"), ["tree_id", "message_id"])
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(BREAK))
    turns = turns.select(
        "tree_id", "leaf_id", "up", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
        F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"), F.coalesce(F.col("role") == trained_role, F.lit(False))
        .alias("trained"))
    branch = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("up"))
    size = F.char_length("head") + F.char_length("body") + len(END) + 1
    start = F.sum(size).over(branch) - F.char_length("body") - len(END) - 1
    turns = turns.withColumn("start", start).groupBy("tree_id", "leaf_id").agg(
        F.avg("score").alias("score"), F.array_sort(F.collect_list(F.struct(
            (-F.col("up")).alias("place"), F.concat("head", "body", F.lit(f"{END}\n")).alias("turn"), "trained",
            F.col("start"), (F.col("start") + F.char_length("body")).alias("end")))).alias("turns"))
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id"))
    out = turns.withColumn("branch", rank)
    if branches is not None:
        out = out.where(F.col("branch") <= branches)
    return out.select(
        "tree_id", "leaf_id", "branch", "score",
        F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: F.struct(t["start"], t["end"])).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    turns = F.slice(F.split(formatted, r"<\|im_start\|>"), F.lit(2), F.size(F.split(formatted, r"<\|im_start\|>")))
    head = lambda t: F.substring_index(t, "\n", 1)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.replace(head(t), F.lit(BREAK), F.lit("\n"))).alias("role"),
        unescape(F.substring(t, F.char_length(head(t)) + 2,
                             F.char_length(t) - F.char_length(head(t)) - len(END) - 2)).alias("text")))


def trained_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, without escapes."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(
        formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")

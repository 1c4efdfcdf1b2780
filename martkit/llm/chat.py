"""Conversation formatting: best branches of reply trees as training text with a loss mask.

A message names the message it replies to. Every message without replies ends one branch,
which runs from the tree's root down to it. Branches are ranked by the mean score of their
messages, and each chosen branch becomes one formatted conversation.

Branches are found by self-joins that double their reach in each round, so a thread of a
thousand messages takes ten rounds. The template marks each turn with control strings.
Where a text contains such a string itself, a backslash after its first character keeps it
from being read as one, and reading the conversation back removes it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.session import shared_dir

# Opening and closing control strings of each known role. Other roles are named in the text.
MARKS = {"user": ("[INST]", "[/INST]"), "system": ("[SYS]", "[/SYS]"), "assistant": ("<s>", "</s>")}
NAMED_OPEN, NAMED_TEXT, NAMED_CLOSE = "[TURN]", "[AS]", "[/TURN]"
TRAINED_ROLE = "assistant"

_CONTROL_TAIL = r"(/?s>|/?INST\]|/?SYS\]|/?TURN\]|AS\])"
_TURN = r"(?s)\[INST\].*?\[/INST\]|\[SYS\].*?\[/SYS\]|<s>.*?</s>|\[TURN\].*?\[/TURN\]"


def escape(text: Column) -> Column:
    """Add a backslash inside everything that reads as a control string, however often escaped."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL_TAIL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Take one backslash out of every escaped control string; the exact inverse of ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL_TAIL, r"$1$2$3")


def best_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The ``per_tree`` best root-to-leaf branches of each reply tree.

    ``messages`` has ``tree``, ``node``, ``parent``, ``score``, ``role`` and ``text``; other
    columns are ignored. A reply has a larger ``node`` than its parent; a message whose parent
    is null, missing or not smaller starts a branch of its own, so loops cannot occur. Null
    scores count as 0. Equal mean scores are settled by the larger leaf. Of several
    messages with the same tree and node, one (the first by parent, role, text) counts.

    Returns ``tree``, ``leaf``, ``position`` (from 0), ``role`` and ``text``.
    """
    shared_dir(messages.sparkSession)
    key = Window.partitionBy("tree", "node").orderBy("parent", "role", "text")
    messages = (
        messages.select("tree", "node", "parent", "role", "text", "score")
        .withColumn("copy", F.row_number().over(key))
        .where("copy = 1")
        .drop("copy")
    )
    nodes = messages.select("tree", F.col("node").alias("up"), F.lit(True).alias("found"))
    reach = (
        messages.select("tree", "node", F.when(F.col("parent") < F.col("node"), F.col("parent")).alias("up"), "score")
        .join(nodes, ["tree", "up"], "left")
        .select(
            "tree",
            "node",
            F.when(F.col("found"), F.col("up")).alias("up"),
            F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"),
            F.lit(1).cast("bigint").alias("steps"),
        )
        .checkpoint()
    )
    # Round k knows each message's ancestor 2^k replies up, and the scores on the way there.
    # Messages that have reached their root are set aside, so each round only moves deeper ones.
    at_root, rounds = reach.where("up IS NULL"), []
    below = reach.where("up IS NOT NULL")
    most_tasks = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while not below.isEmpty():
        rounds.append(below.select("tree", "node", "up"))
        above = below.union(at_root).select(
            "tree", F.col("node").alias("up"), F.col("up").alias("next"),
            F.col("total").alias("more"), F.col("steps").alias("further"),
        )
        moved = (
            below.join(above, ["tree", "up"])
            .select(
                "tree",
                "node",
                F.col("next").alias("up"),
                (F.col("total") + F.col("more")).alias("total"),
                (F.col("steps") + F.col("further")).alias("steps"),
            )
            .checkpoint()
        )
        at_root = at_root.union(moved.where("up IS NULL")).coalesce(most_tasks)
        below = moved.where("up IS NOT NULL")
    leaves = at_root
    if rounds:
        leaves = at_root.join(rounds[0].select("tree", F.col("up").alias("node")), ["tree", "node"], "left_anti")
    best = Window.partitionBy("tree").orderBy((F.col("total") / F.col("steps")).desc(), F.col("node").desc())
    members = (
        leaves.withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= per_tree)
        .select("tree", F.col("node").alias("leaf"), "node", (F.col("steps") - 1).alias("position"))
    )
    # After k rounds, each branch holds its lowest 2^k messages; the next round doubles them.
    for k, jump in enumerate(rounds):
        higher = members.join(jump, ["tree", "node"]).select(
            "tree", "leaf", F.col("up").alias("node"), (F.col("position") - 2**k).alias("position")
        )
        members = members.unionByName(higher).checkpoint()
    return members.join(messages.select("tree", "node", "role", "text"), ["tree", "node"]).select(
        "tree", "leaf", "position", "role", "text"
    )


def format_conversations(turns: DataFrame, keys: list[str]) -> DataFrame:
    """One formatted conversation per ``keys``, from rows of ``position``, ``role`` and ``text``.

    Null roles and texts count as empty. Returns the keys, ``formatted``, and ``loss_spans``:
    start (from 1) and length, in characters of ``formatted``, of each assistant text. The
    conversation is one value, so all its turns must fit in one row.
    """
    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    opening = F.concat(F.lit(NAMED_OPEN), escape(role), F.lit(NAMED_TEXT))
    closing = F.lit(NAMED_CLOSE)
    for name, (start, end) in MARKS.items():
        opening = F.when(role == name, F.lit(start)).otherwise(opening)
        closing = F.when(role == name, F.lit(end)).otherwise(closing)
    pieces = turns.select(
        *keys, "position", (role == TRAINED_ROLE).alias("trained"), opening.alias("opening"),
        text.alias("body"), closing.alias("closing"),
    )
    order = Window.partitionBy(*keys).orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    width = F.length("opening") + F.length("body") + F.length("closing")
    pieces = pieces.select(
        *keys,
        F.struct(
            "position",
            F.concat("opening", "body", "closing").alias("piece"),
            "trained",
            (F.sum(width).over(order) - F.length("body") - F.length("closing") + 1).cast("int").alias("start"),
            F.length("body").alias("length"),
        ).alias("turn"),
    )
    return (
        pieces.groupBy(*keys)
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select(
            *keys,
            F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
            F.transform(
                F.filter("turns", lambda t: t["trained"]),
                lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")),
            ).alias("loss_spans"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""

    def turn(piece: Column) -> Column:
        named = len(NAMED_OPEN) + 1
        split = F.instr(piece, NAMED_TEXT)
        role = unescape(F.substring(piece, F.lit(named), split - named))
        text = F.substring(
            piece, split + len(NAMED_TEXT), F.length(piece) - split - len(NAMED_TEXT) - len(NAMED_CLOSE) + 1
        )
        for name, (start, end) in MARKS.items():
            is_role = piece.startswith(start)
            role = F.when(is_role, F.lit(name)).otherwise(role)
            inner = F.substring(piece, F.lit(len(start) + 1), F.length(piece) - len(start) - len(end))
            text = F.when(is_role, inner).otherwise(text)
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of formatted conversations, taken from the formatted text alone.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn as read back;
    ``loss_sha256`` and ``loss_chars`` cover the unescaped texts under the loss mask.
    """
    loss = F.array_join(
        F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"], s["length"]))), ""
    )
    read = conversations.select("*", read_turns(F.col("formatted")).alias("turns"), loss.alias("loss"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "tree",
        "leaf",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def threads(conversations: DataFrame) -> DataFrame:
    """Messages of linear conversations, each replying to the one before.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``. Rows of the same turn are all kept,
    in the order of role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        F.col("conv_id").alias("tree"),
        F.row_number().over(order).cast("bigint").alias("node"),
        (F.row_number().over(order) - 1).cast("bigint").alias("parent"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def format_threads(conversations: DataFrame) -> DataFrame:
    """Every linear conversation formatted, with digests of what its text reads back as."""
    branches = best_branches(threads(conversations))
    return conversation_digests(format_conversations(branches, ["tree", "leaf"])).withColumnRenamed("tree", "conv_id")

"""Chat formatting of reply trees.

Messages point to the message they reply to.  Root-to-leaf paths are enumerated by
iterative self-joins that double their reach: after round n every message knows its
ancestor 2^n steps up and the score summed on the way, so a thread of a thousand replies
takes ten joins; messages that have reached their root are not extended again.  Branches are
ranked by score, and the chosen paths are read off the same jump tables and formatted, one
conversation each.

The template marks turns with control strings.  Texts have theirs escaped, reversibly, so
that no message can open or close a turn.  The loss mask lists the assistant's texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martcraft.session import stored

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    """``text`` without control strings; :func:`unescaped` gives it back."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;|"), F.lit("<|")), F.lit("&amp;"), F.lit("&"))


def _escaped_role(role: Column) -> Column:
    return F.replace(escaped(role), F.lit("\n"), F.lit("&#10;"))


def _unescaped_role(role: Column) -> Column:
    return unescaped(F.replace(role, F.lit("&#10;"), F.lit("\n")))


def _place() -> Column:
    return F.struct("parent", F.coalesce("score", F.lit(0.0)).alias("score"))


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree, leaf, branch, id, depth) for every message on the best paths of each tree.

    ``messages`` has tree, id, parent and score.  Of messages that share tree and id the one
    with the smallest parent and score counts; messages without tree or id lie on no path.
    A message whose parent is null or missing is a root; messages in a circle of replies have
    no root and lie on no path.  A path's score is the sum of its messages'; ties go to the
    smaller leaf.
    """
    nodes = stored(messages.groupBy("tree", "id").agg(F.min(_place()).alias("place")).select("tree", "id", "place.*"))
    known = nodes.select("tree", F.col("id").alias("up"))
    reach = stored(nodes.withColumn("up", F.col("parent")).join(known, ["tree", "up"], "left_semi")
                   .select("tree", "id", "up", "score")
                   .unionByName(nodes.join(known.withColumnRenamed("up", "parent"), ["tree", "parent"], "left_anti")
                                .select("tree", "id", F.lit(None).cast(nodes.schema["id"].dataType).alias("up"), "score")))
    ended = reach.where(F.col("up").isNull())
    open_ends, jumps, waiting = reach.where(F.col("up").isNotNull()), [], None
    while (now := open_ends.count()) and now != waiting:
        waiting = now
        jumps.append(open_ends.select("tree", "id", "up"))
        above = ended.union(open_ends).select(
            "tree", F.col("id").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"))
        longer = stored(open_ends.join(above, ["tree", "up"]).select(
            "tree", "id", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score")))
        ended, open_ends = ended.union(longer.where(F.col("up").isNull())), longer.where(F.col("up").isNotNull())
    inner = nodes.select("tree", F.col("parent").alias("id"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "id"))
    path = stored(ended.join(inner, ["tree", "id"], "left_anti")
                  .withColumn("branch", rank).where(F.col("branch") <= branches)
                  .select("tree", F.col("id").alias("leaf"), "branch", "id", F.lit(0).alias("steps")))
    for power in reversed(range(len(jumps))):
        higher = path.join(jumps[power], ["tree", "id"]).select(
            "tree", "leaf", "branch", F.col("up").alias("id"), (F.col("steps") + (1 << power)).alias("steps"))
        path = stored(path.union(higher))
    return path.withColumn("depth", F.max("steps").over(Window.partitionBy("tree", "leaf")) - F.col("steps")).drop("steps")


def format_conversations(messages: DataFrame, branches: int = 1, learned_role: str = "assistant") -> DataFrame:
    """(tree, branch, formatted, loss_mask): one conversation per chosen path.

    ``messages`` has tree, id, parent, score, role and text; null roles and texts count as
    empty, and messages without a tree form one.  Repeated messages count once.  loss_mask
    holds (start, length) in code points of ``formatted`` for the texts of ``learned_role``.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    messages = messages.withColumn("tree", F.struct("tree"))  # a struct is never null, so joins find it
    own = messages.groupBy("tree", "id").agg(F.min(F.struct(_place(), "role", "text")).alias("message")) \
        .select("tree", "id", "message.role", "message.text")
    turn = own.select("tree", "id", (role == learned_role).alias("learned"), F.concat(
        F.lit(OPEN), _escaped_role(role), F.lit("\n")).alias("head"), escaped(F.coalesce("text", F.lit(""))).alias("body"))
    turns = best_paths(messages, branches).join(turn, ["tree", "id"])
    size = F.length("head") + F.length("body") + len(CLOSE)
    before = F.sum(size).over(Window.partitionBy("tree", "branch").orderBy("depth")) - size + F.length("head")
    turns = turns.withColumn("start", before)
    listed = F.array_sort(F.collect_list(F.struct("depth", "learned", "start", "head", "body")))
    return turns.groupBy("tree", "branch").agg(listed.alias("turns")).select(
        "tree.tree", "branch",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(
            t["start"].alias("start"), F.length(t["body"]).alias("length"))).alias("loss_mask"))


def parsed_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    pieces = F.split(formatted, "\\Q" + CLOSE + "\\E")
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        _unescaped_role(F.substring_index(F.substr(p, F.lit(len(OPEN) + 1)), "\n", 1)).alias("role"),
        unescaped(F.substr(p, F.locate("\n", p) + 1)).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format linear conversations and report what the output holds, read back from it.

    ``conversations`` has conv_id, turn, role and text.  Each turn replies to the one before
    it; turns with equal or null numbers follow in the order of role and text, null first.
    Rows without a conv_id form one conversation.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    messages = stored(conversations.select(F.struct("conv_id").alias("tree"), place.alias("id"), "role", "text")) \
        .withColumn("parent", F.when(F.col("id") > 1, F.col("id") - 1)).withColumn("score", F.lit(1.0))
    masked = F.transform("loss_mask", lambda s: unescaped(F.substr("formatted", s["start"] + 1, s["length"])))
    turns = F.transform(parsed_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return format_conversations(messages).select(
        "tree.conv_id", F.col("formatted"), turns.alias("turns"), F.array_join(masked, "").alias("loss")) \
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
                F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                F.length("formatted").cast("long").alias("formatted_chars"))

"""Chat transcripts from reply trees, for training on the assistant's turns.

Messages form trees by the message that each one answers. Every path from a root
to a leaf is a conversation. Paths are found by self-joins that double their
reach: after k joins each message knows its ancestor 2^k replies up and the sum
of the scores on the way, so a thread of a thousand turns takes ten joins. Paths
are ranked by the mean score of their messages. Only the best of each tree are
laid out message by message and formatted, so a long thread with many endings
takes no more room than its messages and the paths asked for.

A turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``. Where a text holds such a marker itself, a backslash is put into
it, and ``read_turns`` takes it out again, so any text survives the round trip.

Defined results: a null text or role counts as empty, a null score as zero.
Messages that answer an unknown message are roots. Messages in or below a cycle
of replies have no root and no path. Rows that repeat a message id are one
message, the smallest by role and text. Equal scores are ranked by leaf. Rows
without a tree form one tree; messages without an id are in no path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftgrid.session import checkpointed

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|im_", r"<$1\\|im_")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|im_", r"<$1|im_")


def _role_line(role: Column) -> Column:
    """The role on one line: backslashes and line breaks are spelled out."""
    return F.replace(F.replace(_escaped(role), F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\l"))


def _role(line: Column) -> Column:
    return _unescaped(F.replace(F.replace(line, F.lit("\\l"), F.lit("\n")), F.lit("\\b"), F.lit("\\")))


def threads(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations: every turn answers the one before it."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select(F.col("conv_id").alias("tree"), F.row_number().over(order).cast("long").alias("message"), "role", "text")
    return rows.select("tree", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("answers"), "role", "text", F.lit(0.0).alias("score"))


def climbs(messages: DataFrame) -> list[DataFrame]:
    """How far up its path each message sees: ``to``, the message 2^k replies up in the k-th frame.

    ``total`` and ``steps`` are the sum of the scores and the number of the messages
    before ``to``. In the last frame ``to`` is null, and they cover the whole path up
    to the root, but for messages that have no root.
    """
    known = messages.select("tree", F.col("message").alias("answers"), F.lit(True).alias("known"))
    first = messages.select("tree", "message", "answers", "score").join(known, ["tree", "answers"], "left")
    frames = [checkpointed(first.select("tree", "message", F.when(F.col("known"), F.col("answers")).alias("to"), F.col("score").alias("total"), F.lit(1).cast("long").alias("steps")))]
    longest = frames[0].where("to is not null").count()
    while 2 ** (len(frames) - 1) <= longest and not (below := frames[-1].where("to is not null")).isEmpty():
        above = frames[-1].select("tree", F.col("message").alias("to"), F.col("to").alias("further"), F.col("total").alias("more"), F.col("steps").alias("more_steps"))
        moved = below.join(above, ["tree", "to"]).select(
            "tree", "message", F.col("further").alias("to"), (F.col("total") + F.col("more")).alias("total"), (F.col("steps") + F.col("more_steps")).alias("steps")
        )
        frames.append(checkpointed(frames[-1].where("to is null").unionByName(moved)))
    return frames


def best_paths(frames: list[DataFrame], best: int) -> DataFrame:
    """``tree``, ``leaf``, ``rank``, and every ``message`` with its distance ``up`` from the leaf, for the best paths of each tree."""
    answered = frames[0].where("to is not null").select("tree", F.col("to").alias("message"))
    leaves = frames[-1].where("to is null").join(answered, ["tree", "message"], "left_anti")
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("steps")), "message")
    chosen = leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    reached = checkpointed(chosen.select("tree", F.col("message").alias("leaf"), "rank", "message", F.lit(0).cast("long").alias("up")))
    for k, frame in enumerate(frames[:-1]):
        above = reached.join(frame.where("to is not null"), ["tree", "message"])
        above = above.select("tree", "leaf", "rank", F.col("to").alias("message"), (F.col("up") + 2**k).alias("up"))
        reached = checkpointed(reached.unionByName(above))
    return reached


def format_trees(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` paths of each tree as text.

    Takes ``tree``, ``message``, ``answers``, ``role``, ``text`` and ``score``.
    Returns ``tree``, ``leaf``, ``rank``, ``formatted`` and ``loss``: the places in
    code points (``start``, ``length``) of the assistant's texts.
    """
    clean = messages.select(
        F.struct(F.col("tree").alias("id")).alias("tree"), "message", "answers", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score")
    )
    nth = F.row_number().over(Window.partitionBy("tree", "message").orderBy("role", "text", "answers"))
    clean = checkpointed(clean.withColumn("nth", nth).where("nth = 1").drop("nth"))
    head, body = F.concat(F.lit(START), _role_line(F.col("role")), F.lit("\n")), _escaped(F.col("text"))
    turns = clean.select("tree", "message", (F.col("role") == TRAINED_ROLE).alias("trained"), head.alias("head"), body.alias("body"))
    placed = best_paths(climbs(clean), best).join(turns, ["tree", "message"])
    size = F.length("head") + F.length("body") + len(END)
    end = F.sum(size).over(Window.partitionBy("tree", "leaf").orderBy(F.desc("up")))
    placed = placed.select(
        "tree", "leaf", "rank", F.struct(
            (-F.col("up")).alias("at"), F.concat("head", "body", F.lit(END)).alias("turn"), "trained",
            (end - len(END) - F.length("body")).alias("start"), F.length("body").cast("long").alias("length"),
        ).alias("t"),
    )
    whole = placed.groupBy("tree", "leaf", "rank").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    loss = F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    return whole.select(F.col("tree.id").alias("tree"), "leaf", "rank", F.array_join("turns.turn", "").alias("formatted"), loss.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """Array of ``role`` and ``text`` read back from a formatted conversation."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    after = lambda t: F.substr(t, F.lit(len(START) + 1))
    return F.transform(
        turns,
        lambda t: F.struct(
            _role(F.substring_index(after(t), "\n", 1)).alias("role"),
            _unescaped(F.substr(t, F.locate("\n", t) + 1)).alias("text"),
        ),
    )


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss, lambda s: _unescaped(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))

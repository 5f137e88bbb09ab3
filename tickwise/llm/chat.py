"""Chat transcripts for training from trees of replies, with a mask of the text to learn.

Where people answer one message in several ways, a discussion is a tree. Every path from its first
message to a last reply is a possible conversation. Paths are ranked by the mean score of their
messages, and the best ones are written with a template that marks each turn:

    <|im_start|>role
    text<|im_end|>

Markers inside a text are defused by a backslash (``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|``), which
:func:`turns` takes back. Paths are followed by joins of the table with itself that double their reach each
time, so their number grows with the logarithm of the longest conversation. Texts are joined at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Role whose texts a model learns to write.
LEARNED = "assistant"


def escaped(text: Column) -> Column:
    """Text without any marker; a null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _escaped_role(role: Column) -> Column:
    """A role on one line: backslashes are doubled and line breaks become ``\\n``."""
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescaped_role(role: Column) -> Column:
    parts = F.split(unescaped(role), r"\\\\")
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def turns(formatted: Column) -> Column:
    """The turns of a transcript as ``array<struct<role, text>>``."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    head = F.lit(len(START) + 1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(F.substr(piece, head), "\n", 1)
        text = F.substr(piece, head + F.length(role) + 1)
        return F.struct(_unescaped_role(role).alias("role"), unescaped(text).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def learned_text(formatted: Column, spans: Column) -> Column:
    """What the ``spans`` of a transcript cover, as it was before escaping."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def in_order(rows: DataFrame) -> DataFrame:
    """The tree of a plain conversation: each of the ``rows`` (tree, id) replies to the one with the next smaller id."""
    before = F.lag("id").over(Window.partitionBy("tree").orderBy("id"))
    return rows.select("tree", "id").distinct().select("tree", "id", before.alias("parent"), F.lit(0.0).alias("score"))


def _same(a: str, b: str, left: str = "id", right: str = "id") -> Column:
    return F.col(f"{a}.tree").eqNullSafe(F.col(f"{b}.tree")) & (F.col(f"{a}.{left}") == F.col(f"{b}.{right}"))


def best_paths(replies: DataFrame, most: int = 1) -> DataFrame:
    """Messages on the ``most`` best paths of each tree: tree, path (from 1), id and ``above``, the replies after it.

    ``replies`` has tree, id, parent (NULL for a first message) and score. A reply to a message that isn't
    there begins a path of its own. Ties go by the smaller id of the last message. A message without a score
    counts 0. Of repeated ids, the smallest parent and the highest score count. Messages without an id,
    and those that reply to each other in a circle, lie on no path.
    """
    nodes = replies.where("id IS NOT NULL").groupBy("tree", "id").agg(F.min("parent").alias("up"), F.coalesce(F.max("score"), F.lit(0.0)).alias("total"))
    reached = nodes.withColumn("length", F.lit(1)).checkpoint()
    last = reached.alias("n").join(reached.alias("r"), _same("n", "r", right="up"), "left_anti").select("tree", "id")
    jumps, open_before = [], None
    while (still_open := reached.where("up IS NOT NULL").count()) and still_open != open_before:
        below = reached.where("up IS NOT NULL")
        jumps.append(below.select("tree", "id", "up"))
        further = below.alias("n").join(reached.alias("m"), _same("n", "m", left="up"), "left").select(
            "n.tree", "n.id", "m.up", (F.col("n.total") + F.coalesce("m.total", F.lit(0.0))).alias("total"),
            (F.col("n.length") + F.coalesce("m.length", F.lit(0))).alias("length"),
        )
        reached, open_before = reached.where("up IS NULL").unionByName(further).checkpoint(), still_open
    ended = reached.where("up IS NULL").alias("n").join(last.alias("l"), _same("n", "l"), "left_semi")
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("length")), "id")
    members = ended.withColumn("path", F.row_number().over(best)).where(F.col("path") <= most).select("tree", "path", "id", "length", F.lit(0).alias("above"))
    for k, jump in reversed(list(enumerate(jumps))):
        higher = members.alias("m").join(jump.alias("j"), _same("m", "j")).select(
            "m.tree", "m.path", F.col("j.up").alias("id"), "m.length", (F.col("m.above") + (1 << k)).alias("above")
        )
        members = members.unionByName(higher.where(F.col("above") < F.col("length"))).checkpoint()
    return members.drop("length")


def write(messages: DataFrame, paths: DataFrame) -> DataFrame:
    """One transcript for each path: tree, path, ``formatted`` and ``spans``, where the text to learn stands.

    ``messages`` has tree, id, role and text. Rows that share an id stand in the same place of their path, one
    after the other by role and text. ``spans`` is ``array<struct<start, length>>`` in code points, from 0.
    """
    placed = messages.alias("t").join(paths.alias("p"), _same("t", "p")).select("p.tree", "path", "above", "role", "text")
    role, text = _escaped_role(F.coalesce("role", F.lit(""))), escaped(F.col("text"))
    marked = placed.select("tree", "path", "above", "role", role.alias("name"), text.alias("text"))
    order = Window.partitionBy("tree", "path").orderBy(F.desc("above"), "role", "text")
    size = F.length("name") + F.length("text") + len(START) + len(END) + 1
    ends = marked.withColumn("end", F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    turn = F.struct("end", F.concat(F.lit(START), "name", F.lit("\n"), "text", F.lit(END)).alias("turn"), F.length("text").cast("long").alias("length"), (F.col("role") == LEARNED).alias("learned"))
    whole = ends.groupBy("tree", "path").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    spans = F.transform(
        F.filter("turns", lambda t: t["learned"]),
        lambda t: F.struct((t["end"] - len(END) - t["length"]).alias("start"), t["length"].alias("length")),
    )
    return whole.select("tree", "path", F.array_join("turns.turn", "").alias("formatted"), spans.alias("spans"))

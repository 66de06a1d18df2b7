"""The prefix tree of conversations and totals over its subtrees, by parallel tree contraction.

Conversations that start alike share their first nodes, which is what a model
server or a packed training batch can compute once. Totals of all subtrees take
a number of join rounds that grows with the logarithm of the tree, not with its
depth: each round first compresses chains of nodes with one child (by doubling
the stretch that each node has summed), then rakes all leaves into their
parents. Nodes that left in a chain get their totals afterwards, last round first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.frames import WorkTables, column
from salescope.llm.order import EMPTY_SHA256, joined_sha256, place_turns

_BLOCK = 1 << 14
SUMS = ["leaves", "saved"]


def _digest() -> list[Column]:
    """120 bits for a turn at its place, as two numbers."""
    hexed = F.sha2(F.concat_ws(":", F.col("place").cast("string"), "print"), 256)
    return [F.conv(F.substring(hexed, start, 15), 16, 10).cast("long") for start in (1, 16)]


def _prefix_keys(turns: DataFrame, tables: WorkTables) -> DataFrame:
    """``conversation``, ``place``, ``bytes`` of the turn, and keys ``a``, ``b`` of all turns up to it; ``up_a``, ``up_b`` without it.

    A key is the exclusive or of the turns' digests, each of which covers its
    place. Long conversations are summed in blocks.
    """
    said = F.sha2(F.concat_ws(":", F.length("role").cast("string"), "role", "text"), 256)
    placed = place_turns(turns, tables, {"print": said, "bytes": F.octet_length("text").cast("long")})
    one, two = _digest()
    rows = placed.select("conversation", "place", "bytes", one.alias("x"), two.alias("y"))
    rows = tables.save(rows.withColumn("block", F.floor(F.col("place") / _BLOCK)))
    within = Window.partitionBy("conversation", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conversation").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conversation", "block").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")).select(
        "conversation", "block", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"before_{c}") for c in "xy"])
    summed = rows.withColumns({k: F.bit_xor(c).over(within) for k, c in (("a", "x"), ("b", "y"))}).join(blocks, ["conversation", "block"])
    a, b = F.col("a").bitwiseXOR(F.col("before_x")), F.col("b").bitwiseXOR(F.col("before_y"))
    return summed.select(
        "conversation", (F.col("place") + 1).alias("depth"), "bytes", a.alias("a"), b.alias("b"), a.bitwiseXOR(F.col("x")).alias("up_a"), b.bitwiseXOR(F.col("y")).alias("up_b"))


def _compress(tree: DataFrame, tables: WorkTables) -> tuple[DataFrame, DataFrame | None]:
    """``tree`` without its nodes of one child, and these: ``node``, the ``end`` of its chain and the sums up to there."""
    kids = tree.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("kids"), F.min("node").alias("next"))
    chain = tables.save(tree.join(kids.where("kids = 1 and node is not null"), "node").select("node", "next", *SUMS))
    heads = chain
    if chain.isEmpty():
        return tree, None
    while True:
        ahead = chain.select(F.col("node").alias("next"), F.col("next").alias("then"), *[F.col(s).alias(f"more_{s}") for s in SUMS])
        if chain.join(ahead, "next", "left_semi").isEmpty():
            break
        chain = tables.save(chain.join(ahead, "next", "left").select(
            "node", F.coalesce("then", "next").alias("next"), *[(F.col(s) + F.coalesce(f"more_{s}", F.lit(0))).alias(s) for s in SUMS]))
    chain = chain.withColumnRenamed("next", "end")
    # The first node of each chain hands its end, and the sums on the way, to the parent above.
    first = chain.join(tree.select("node", "parent"), "node").join(heads.select(F.col("node").alias("parent")), "parent", "left_anti")
    moved = first.select(F.col("end").alias("node"), F.col("parent").alias("above"))
    passed = first.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(*[F.sum(s).alias(f"more_{s}") for s in SUMS])
    rest = tree.join(chain, "node", "left_anti").join(moved.withColumn("moved", F.lit(True)), "node", "left").join(passed, "node", "left")
    return rest.select("node", F.when(F.col("moved"), F.col("above")).otherwise(F.col("parent")).alias("parent"),
                       *[(F.col(s) + F.coalesce(f"more_{s}", F.lit(0))).alias(s) for s in SUMS]), chain


def subtree_totals(tree: DataFrame, tables: WorkTables) -> DataFrame:
    """``node`` and the sums of ``leaves`` and ``saved`` over the node and all below it.

    ``tree`` has ``node``, ``parent`` (null at a root) and each node's own ``leaves`` and ``saved``.
    """
    totals, chains = [], []
    while True:
        rest, chain = _compress(tree, tables)
        rest = tables.save(rest) if chain is not None else rest
        inner = rest.select(F.col("parent").alias("node")).where("node is not null").distinct()
        leaves = tables.save(rest.join(inner, "node", "left_anti"))
        totals.append(leaves.select("node", *SUMS))
        chains.append(chain)
        raked = leaves.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(*[F.sum(s).alias(f"more_{s}") for s in SUMS])
        tree = tables.save(rest.join(raked, "node", "left").join(leaves.select("node"), "node", "left_anti").select(
            "node", "parent", *[(F.col(s) + F.coalesce(f"more_{s}", F.lit(0))).alias(s) for s in SUMS]))
        if tree.isEmpty():
            break
    known = None
    for leaves, chain in zip(reversed(totals), reversed(chains)):
        known = leaves if known is None else known.unionByName(leaves)
        if chain is not None:
            ends = known.select(F.col("node").alias("end"), *[F.col(s).alias(f"more_{s}") for s in SUMS])
            known = tables.save(known.unionByName(chain.join(ends, "end").select("node", *[(F.col(s) + F.col(f"more_{s}")).alias(s) for s in SUMS])))
    return known


def prefix_tree(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", conversations: DataFrame | None = None,
) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one (the root) on.

    ``conv_id`` is the smallest conversation that begins so and, with ``depth``
    (number of turns), names the node; ``parent_conv_id`` names its parent.
    ``n_convs`` conversations begin so; ``n_children`` and ``n_leaves`` count the
    node's children and the childless nodes in its subtree; ``saved_tokens`` are the
    bytes of text that sharing saves in the subtree (each node's last text, once for
    every conversation but one); ``ends_sha256`` is the digest of the ids of all
    conversations that end here, ascending and joined by commas.

    Turns stand in order of ``turn`` (null first), equal ones by role and text;
    repeated rows are repeated turns; a null role or text is an empty one.
    ``conversations`` (a column named like ``conversation``) adds those without
    turns, which end at the root. Ids are integers; rows without one are left out.
    Other columns are ignored. Without conversations there are no rows.
    """
    tables = WorkTables(turns.sparkSession, "prefixes")
    source = turns.where(column(conversation).isNotNull()).select(
        column(conversation).cast("long").alias("conversation"), column(turn).alias("turn"),
        F.coalesce(column(role), F.lit("")).alias("role"), F.coalesce(column(text), F.lit("")).alias("text"))
    keyed = tables.save(_prefix_keys(source, tables))
    ids = source.select("conversation")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(column(conversation).cast("long").alias("conversation")).where("conversation is not null"))
    root = ids.distinct().select("conversation", *[F.lit(v).cast("long").alias(n) for n, v in (("depth", 0), ("bytes", 0), ("a", 0), ("b", 0))], *[F.lit(None).cast("long").alias(n) for n in ("up_a", "up_b")])
    members = keyed.unionByName(root)
    nodes = members.groupBy("depth", "a", "b").agg(
        F.min("conversation").alias("conv_id"), F.count("*").alias("n_convs"), F.first("bytes").alias("bytes"), F.first("up_a").alias("up_a"), F.first("up_b").alias("up_b"))
    nodes = tables.save(nodes.withColumn("node", F.monotonically_increasing_id()))
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = nodes.join(above, ["depth", "up_a", "up_b"], "left")
    kids = linked.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    linked = tables.save(linked.join(kids, "node", "left").select(
        "node", "parent", "a", "b", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("own")))
    totals = subtree_totals(linked.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("leaves"), F.col("own").alias("saved")), tables)
    last = members.groupBy("conversation").agg(F.max_by(F.struct("a", "b"), "depth").alias("key"), F.max("depth").alias("depth"))
    ends = last.select("conversation", "depth", "key.a", "key.b").join(linked.select("node", "depth", "a", "b"), ["depth", "a", "b"])
    digests = joined_sha256(ends.select(F.col("node").alias("group"), F.col("conversation").alias("place"), F.col("conversation").cast("string").alias("piece")), ",")
    return linked.join(totals, "node").join(digests.withColumnRenamed("group", "node"), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"))

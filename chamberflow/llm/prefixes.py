"""The prefix trie of conversations, with sums over subtrees found by rolling up bands of depths.

A node stands for a sequence of first turns that some conversations share. Its key is a running
combination of the hashes of its turns with their positions, so texts are hashed once and never
travel. The conversation with a node's smallest id leads to all nodes above it.

Sums over subtrees: depths are cut into bands of ``BAND`` levels. A node adds to its ancestors in its
own band only. The tops of the bands form a smaller trie of their own, which is summed the same way;
each completed top then adds to its ancestors in the band above. So a node makes at most ``BAND`` rows
a round, and the rounds grow with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chamberflow.llm.storage import send_code, stored

BAND = 16
#: Conversations that end at one node are gathered in parts of at most this many ids (a power of two).
ID_PART = 1024
#: Parents with at least this share of all nodes as children (so at most 1 / share of them) are broadcast.
MANY_CHILDREN = 0.001

KEY = ["depth", "k1", "k2"]


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, depth, k1, k2, up1, up2, chars, ends): a row for each node on the way of each conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.length(text).cast("long").alias("chars"),
        F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), text, role).alias("h2"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "h1", "h2")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keyed = (hashed.withColumn("depth", F.row_number().over(order))
             .withColumn("k1", F.bit_xor(F.xxhash64("depth", "h1", "h2")).over(so_far))
             .withColumn("k2", F.bit_xor(F.xxhash64("h2", "h1", "depth")).over(so_far)))
    nodes = stored(keyed.select("conv_id", *KEY, F.lag("k1", 1, 0).over(order).alias("up1"), F.lag("k2", 1, 0).over(order).alias("up2"),
                                "chars", F.lead("depth").over(order).isNull().alias("ends")), "turn-nodes")

    zero = F.lit(0).cast("long")
    with_turns = nodes.where("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    tops = with_turns
    if conversations is not None:
        listed = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        tops = tops.unionByName(listed.join(with_turns, "conv_id", "left_anti").withColumn("ends", F.lit(True)))
    return nodes.unionByName(tops.select(
        "conv_id", F.lit(0).alias("depth"), *[zero.alias(c) for c in ("k1", "k2", "up1", "up2", "chars")], "ends"))


def _sums(nodes: DataFrame, paths: DataFrame, deepest: int, step: int = 1) -> DataFrame:
    """(depth, k1, k2, conv_id, leaves, saved): both values of ``nodes`` (conv_id, depth, leaves, saved) summed over
    each subtree. Depths are multiples of ``step``."""
    span = step * BAND
    totals = (F.min("conv_id").alias("conv_id"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    adding = nodes.select("conv_id", "depth", "leaves", "saved")
    if deepest >= span:
        top_paths = paths.where(F.col("depth") % span == 0)
        tops = (adding.withColumn("depth", F.col("depth") - F.col("depth") % span).join(top_paths, ["conv_id", "depth"])
                .groupBy(*KEY).agg(*totals))
        whole = stored(_sums(tops, top_paths, deepest, span), "band-tops")
        adding = adding.unionByName(whole.where("depth > 0").select(
            "conv_id", (F.col("depth") - 1).alias("depth"), "leaves", "saved"))
    band = F.floor(F.col("depth") / span)
    return (adding.select("conv_id", band.alias("band"), F.col("depth").alias("lowest"), "leaves", "saved")
            .join(paths.withColumn("band", band), ["conv_id", "band"]).where("depth <= lowest")
            .groupBy(*KEY).agg(*totals))


def _hash_ids(batches):
    """Parts of ids arrive sorted by node; each node gives the hash of all of them, joined by commas."""
    def rows():
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    found = []
    for node, parts in groupby(rows(), key=lambda r: r[:3]):
        digest, comma = hashlib.sha256(), b""
        for *_, ids in parts:
            digest.update(comma + ids.encode())
            comma = b","
        found.append((*node, digest.hexdigest()))
        if len(found) >= 10_000:
            yield _digests(found)
            found = []
    yield _digests(found)


def _digests(rows):
    kinds = (pa.int32(), pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(list(zip(*rows)) or [()] * 4, kinds)],
                                      names=[*KEY, "ends_sha256"])


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Adds ``parent_conv_id``. A node has its parent's conversation, or starts a new branch; only such starts
    look their parent up."""
    above = F.lag("depth").over(Window.partitionBy("conv_id").orderBy("depth"))
    placed = nodes.withColumn("same", F.coalesce(above == F.col("depth") - 1, F.lit(False)))
    starts = placed.where("not same and depth > 0")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("up1"), F.col("k2").alias("up2"),
                           F.col("conv_id").alias("found"), "n_children")
    crowded = parents.where(F.col("n_children") >= MANY_CHILDREN * nodes.count()).drop("n_children")
    # A start whose parent was found so needs no other; its own id spreads it over the next join.
    near = (starts.join(F.broadcast(crowded.withColumnRenamed("found", "near")), ["depth", "up1", "up2"], "left")
            .withColumn("up1", F.when(F.col("near").isNotNull(), F.col("conv_id")).otherwise(F.col("up1"))))
    looked_up = near.join(parents.drop("n_children"), ["depth", "up1", "up2"], "left").withColumn(
        "parent_conv_id", F.coalesce("near", "found"))
    kept = [*KEY, "conv_id", "n_convs", "n_children", "parent_conv_id"]
    rest = placed.where("same or depth = 0").withColumn("parent_conv_id", F.when(F.col("same"), F.col("conv_id")))
    return looked_up.select(*kept).unionByName(rest.select(*kept))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of ``turns`` (conv_id, turn, role, text), a row for each node.

    A node is a distinct sequence of the first ``depth`` turns (role and text); the root has depth 0. Its members are
    the conversations that start with it. ``conv_id`` is the smallest member, whose first ``depth`` turns are the node's
    text; ``parent_conv_id`` that of its parent (root: null); ``n_convs`` counts members and ``n_children`` children.
    ``n_leaves`` counts nodes without children in the subtree. ``saved_tokens`` adds up over the subtree how many
    characters a shared last text saves: its length times the members but one. ``ends_sha256`` is the SHA-256 of the
    ids of members that end here, ascending and joined by commas.

    Turns are ordered by ``turn``, null first, equal ones by role and then in a fixed order. A null role or text is empty.
    Repeated rows are turns of their own. Rows without a conversation are left out. ``conversations`` (conv_id) may name
    further ones without turns. Without conversations the result is empty. Other columns are ignored.
    """
    send_code(turns.sparkSession)
    paths = _paths(turns, conversations)
    merged = paths.groupBy(*KEY).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                                     F.max("chars").alias("chars"), F.max("up1").alias("up1"), F.max("up2").alias("up2"))
    merged = stored(merged, "trie-nodes")
    children = merged.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("up1").alias("k1"), F.col("up2").alias("k2")).agg(F.count("*").alias("n_children"))
    nodes = stored(merged.join(children, KEY, "left").fillna(0, ["n_children"]), "trie-nodes")

    own = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    sums = _sums(own, paths.select("conv_id", *KEY), deepest).select(*KEY, "leaves", "saved")

    part = F.shiftright("conv_id", ID_PART.bit_length() - 1)
    ids = (paths.where("ends").groupBy(*KEY, part.alias("part"))
           .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    ends = (ids.repartition(*KEY).sortWithinPartitions(*KEY, "part")
            .select(*KEY, "ids").mapInArrow(_hash_ids, "depth int, k1 long, k2 long, ends_sha256 string"))
    return (_with_parents(nodes).join(sums, KEY).join(ends, KEY, "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))

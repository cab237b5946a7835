r"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node of the trie is a distinct sequence of first turns; the conversations that begin with it are its
members. Conversations may be long and openings very common, so neither is ever gathered in one place.
The trie is built by cutting sequences at half depth:

* Digests of passages of 1, 2, 4, ... turns come from their halves, bottom up.
* Every sequence is cut at half of the greatest depth. The prefix before the cut gets a name, made from
  the passage's digest, and the turns behind it form a tree of their own below that name. The upper trie and
  all lower trees are then cut at half their depth in the same step, and so on down to single turns. After
  log2(depth) steps, every prefix has its name, and equal prefixes have equal names.
* Totals go back the same way. What a node counts for is noted at its depth in its smallest member. Sums of
  passages come from their halves; then the total of each lower half is grafted onto all of the upper half. The
  total of a subtree is the sum of such tails over the node's members, since each node below is noted in
  exactly one of them.

Turns are taken in the order of ``turn``, nulls first; equal ones by a digest of role and text. Defined
results: null roles and texts are empty; repeated rows are turns of their own; a conversation without turns
belongs to the root alone; without conversations there is no node. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import ordered_position
from tessera.session import checkpoint_root

# Members are joined to lists of at most 2 to this power before their digest is taken in order.
_IDS_BITS = 8


def _digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def signed_turns(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turn`` with ``sign``, a digest of role and text, and the number of ``bytes`` of the text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    sign = _digest(F.sha2(role, 256), F.sha2(text, 256))
    return turns.select("conv_id", "turn", sign.alias("sign"), F.octet_length(text).cast("bigint").alias("bytes"))


def in_order(turns: DataFrame) -> DataFrame:
    """Signed turns with their place ``at`` in the conversation, from 0 on."""
    placed = ordered_position(turns, [F.col("turn").asc_nulls_first(), "sign"], within=["conv_id"], pos_col="at")
    return placed.withColumn("at", F.col("at") - 1).drop("turn").checkpoint()


def _passages(turns: DataFrame, steps: int) -> list[DataFrame]:
    """Digests of the passages of 2 to the power of 0, 1, ... turns, each made of its two halves."""
    passages = [turns.select("conv_id", "at", "sign")][:steps]
    for _ in range(1, steps):
        halves = [F.max(F.when(F.col("at") % 2 == i, F.col("sign"))) for i in (0, 1)]
        whole = passages[-1].groupBy("conv_id", F.shiftright("at", 1).alias("at")).agg(_digest(*halves).alias("sign"))
        passages.append(whole.where("sign IS NOT NULL").checkpoint())
    return passages


def _prefix_names(members: DataFrame, passages: list[DataFrame]) -> DataFrame:
    """``conv_id``, ``at`` and ``name`` of every prefix of ``at`` turns, the empty one included."""
    names = members.select("conv_id", F.lit(0).cast("bigint").alias("at"), F.lit(b"").alias("name"))
    for passage in reversed(passages):
        # A prefix named so far is followed by a passage of half the last length, if the conversation goes on.
        cut = names.withColumn("at", 2 * F.col("at")).join(passage, ["conv_id", "at"], "left")
        longer = F.struct((F.col("at") + 1).alias("at"), _digest(F.col("name"), F.col("sign")).alias("name"))
        both = F.filter(F.array(F.struct("at", "name"), longer), lambda x: x["name"].isNotNull())
        names = cut.select("conv_id", F.explode(both).alias("x")).select("conv_id", "x.*")
    return names


def _paths(names: DataFrame, turns: DataFrame) -> DataFrame:
    """The prefixes of each conversation with their ``parent``, the ``bytes`` of their last text, and whether the
    conversation has ``more`` turns."""
    after = (F.col("at") + 1).alias("at")
    facts = names.unionByName(names.select("conv_id", after, F.col("name").alias("parent")), allowMissingColumns=True)
    facts = facts.unionByName(turns.select("conv_id", after, "bytes"), allowMissingColumns=True)
    facts = facts.unionByName(turns.select("conv_id", "at", F.lit(1).alias("more")), allowMissingColumns=True)
    found = [F.max(c).alias(c) for c in ("name", "parent", "bytes", "more")]
    return facts.groupBy("conv_id", "at").agg(*found).where("name IS NOT NULL").checkpoint()


def _subtree_totals(nodes: DataFrame, paths: DataFrame, steps: int) -> DataFrame:
    """``name`` with ``leaves`` and ``saved`` summed over all nodes below."""
    values = [F.sum(c).alias(c) for c in ("leaves", "saved")]
    sums = [nodes.select("conv_id", "at", "leaves", "saved")][:steps]
    for _ in range(1, steps):
        sums.append(sums[-1].groupBy("conv_id", F.shiftright("at", 1).alias("at")).agg(*values).checkpoint())
    zero = F.lit(0).cast("bigint")
    tails = paths.groupBy("conv_id").agg(F.max("at").alias("last"))
    tails = tails.select("conv_id", "last", zero.alias("at"), zero.alias("leaves"), zero.alias("saved"))
    for step, part in reversed([*enumerate(sums)]):
        # What comes after the lower half comes after the upper half too, besides the lower half itself.
        lower = part.select("conv_id", F.col("at").alias("lower"), F.col("leaves").alias("l"), F.col("saved").alias("s"))
        cut = tails.withColumn("lower", 2 * F.col("at") + 1).join(lower, ["conv_id", "lower"], "left")
        graft = [(F.col(c) + F.coalesce(x, F.lit(0))).alias(c) for c, x in (("leaves", "l"), ("saved", "s"))]
        halves = F.array(F.struct((F.col("lower") - 1).alias("at"), *graft), F.struct(F.col("lower").alias("at"), "leaves", "saved"))
        there = F.filter(halves, lambda x: F.shiftleft(x["at"], step) <= F.col("last"))
        tails = cut.select("conv_id", "last", F.explode(there).alias("x")).select("conv_id", "last", "x.*")
    return tails.join(paths.select("conv_id", "at", "name"), ["conv_id", "at"]).groupBy("name").agg(*values)


def _member_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the ``conv_id`` of each ``name``, in ascending order with commas between, whatever their number."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, running = None, None
        for batch in batches:
            done = []
            for next_name, ids in zip(batch["name"].to_pylist(), batch["ids"].to_pylist()):
                if next_name != name:
                    done += [] if name is None else [(name, running.hexdigest())]
                    name, running = next_name, hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield _batch(done)
        yield _batch([] if name is None else [(name, running.hexdigest())])

    def _batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"name": pa.array([r[0] for r in rows], pa.binary()), "ends_sha256": pa.array([r[1] for r in rows], pa.string())})

    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    lists = members.groupBy("name", F.shiftright("conv_id", _IDS_BITS).alias("part")).agg(ids.alias("ids"))
    return lists.repartition("name").sortWithinPartitions("name", "part").mapInArrow(digest, "name binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie over signed turns:

    ``conv_id`` (its smallest member) and ``depth`` name it, ``parent_conv_id`` with the depth before names its parent;
    ``n_convs`` members, ``n_children``, ``n_leaves`` childless nodes in its subtree, ``saved_tokens`` (bytes of last
    texts that needn't be stored or computed again, summed over its subtree) and ``ends_sha256``, a digest of the
    members that end there. ``members`` (``conv_id``) may name conversations that have no turns.
    """
    checkpoint_root(turns.sparkSession)
    members = turns.select("conv_id").union(members.select("conv_id") if members else turns.select("conv_id").limit(0)).distinct()
    turns = in_order(turns)
    # Prefixes have 0 to `longest` turns, which takes so many cuts.
    steps = ((turns.agg(F.max("at")).first()[0] or 0) + 1).bit_length() if not turns.isEmpty() else 0
    paths = _paths(_prefix_names(members, _passages(turns, steps)).checkpoint(), turns)
    n_convs, saved = F.count(F.lit(1)), (F.count(F.lit(1)) - 1) * F.coalesce(F.max("bytes"), F.lit(0))
    leaves = F.when(F.max("more").isNull(), 1).otherwise(0).cast("bigint")
    nodes = paths.groupBy("name", "at").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"),
        n_convs.alias("n_convs"), saved.alias("saved"), leaves.alias("leaves"),
    ).checkpoint()
    below = _subtree_totals(nodes, paths, steps).select("name", F.col("leaves").alias("l"), F.col("saved").alias("s"))
    children = nodes.groupBy(F.col("parent").alias("name")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = _member_digests(paths.where("more IS NULL").select("name", "conv_id"))
    # Written out, so that Spark can split the join at a node with very many children.
    whole = nodes.join(below, "name").join(children, "name", "left").join(ends, "name", "left").checkpoint()
    return whole.join(parents, "parent", "left").select(
        "conv_id", F.col("at").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
        (F.col("leaves") + F.col("l")).alias("n_leaves"), (F.col("saved") + F.col("s")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )

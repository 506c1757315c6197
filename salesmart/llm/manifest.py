"""A Merkle tree over the rows of a dataset, with a proof for every row.

Rows are the leaves, in order within their group; the roots of the groups, in
order, are the leaves of one more tree, whose root stands for the dataset. A
row's proof lists the digests beside its way to that root, so anyone who holds
the root can check the row without the others.

Each group is cut into blocks of a fixed power of the fanout, which one task
hashes alone. The blocks then exchange their digests as in a butterfly network:
in each round, those at the same place of neighbouring subtrees swap the
digests of these and all hash the parent. So each block gathers its own way to
the root while the tree grows, and no second pass goes down again.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.llm.ordering import running_totals
from salesmart.llm.scratch import stored

FANOUT = 3
SIBLINGS = "array<struct<left: string, right: string>>"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """Digest of a row: each value with its length in bytes before it, a null as a dash."""
    texts = [(F.col(f"`{c}`") if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda digest, beside: F.sha2(F.concat(beside["left"], digest, beside["right"]), 256))


def _parents(digests: list[str]) -> list[str]:
    return [sha256("".join(digests[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(digests), FANOUT)]


def _levels(digests: list[str], height: int, alone: bool) -> list[list[str]]:
    """All levels of a block's subtree, lowest first. A block alone in its group ends where one digest is left."""
    levels = [digests]
    while len(levels) <= height and not (alone and len(levels[-1]) == 1):
        levels.append(_parents(levels[-1]))
    return levels


def _siblings(levels: list[list[str]]) -> pa.Array:
    """Each leaf's siblings on the way to the block's digest."""
    left, right = [], []
    beside = []
    for level in levels[:-1]:
        runs = [level[i:i + FANOUT] for i in range(0, len(level), FANOUT)]
        beside.append([("".join(run[:k]), "".join(run[k + 1:])) for run in runs for k in range(len(run))])
    for i in range(len(levels[0])):
        for height, pairs in enumerate(beside):
            before, after = pairs[i // FANOUT ** height]
            left.append(before)
            right.append(after)
    offsets = pa.array(range(0, len(left) + 1, len(beside)) if beside else [0] * (len(levels[0]) + 1), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"]))


def _map_blocks(blocks: DataFrame, height: int, added: str, compute) -> DataFrame:
    """Add a column computed from the digests of each block (``leaves``) and whether it is ``alone``."""
    schema = StructType([*blocks.schema, *StructType.fromDDL(added)])

    def run(batches):
        for batch in batches:
            leaves, alone = batch.column("leaves"), batch.column("alone").to_pylist()
            for i in range(batch.num_rows):
                digests = leaves[i].values.field("leaf").to_pylist()
                value = compute(_levels(digests, height, alone[i]))
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, value], schema.names)

    return blocks.mapInArrow(run, schema)


def _exchange(blocks: DataFrame) -> DataFrame:
    """Let the blocks of each group swap digests until each knows the group's root and its way there.

    Takes group, block, blocks (their number) and digest. A subtree at the end
    of a group may hold fewer blocks than its neighbours; its blocks then each
    serve several of theirs.
    """
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    state, width = blocks.withColumn("path", F.array().cast(SIBLINGS)), 1
    while width < most:
        # sizes are those of the subtrees that exist; all but the last in a group have ``width`` blocks
        trees = state.withColumns({"subtree": F.floor(F.col("block") / width), "place": F.col("block") % width}).withColumn(
            "family", F.expr(f"transform(sequence(0, {FANOUT - 1}), k -> (subtree - subtree % {FANOUT} + k) * {width})"))
        served = F.expr(f"""flatten(transform(filter(family, low -> low + place < blocks), low -> sequence(
            low + place, least(low + {width}, blocks) - 1, least({width}, blocks - subtree * {width}))))""")
        sent = trees.select("group", "blocks", F.struct("subtree", "digest").alias("sent"), "path", F.col("block").alias("from"), F.explode(served).alias("block"))
        got = sent.groupBy("group", "blocks", "block").agg(
            F.sort_array(F.collect_list("sent")).alias("got"), F.expr("any_value(path) FILTER (WHERE from = block)").alias("path"))
        parted = got.select("group", "blocks", "block", "path", *[
            F.expr(f"array_join(filter(got, x -> x.subtree {side} floor(block / {width})).digest, '')").alias(name)
            for name, side in (("left", "<"), ("own", "="), ("right", ">"))])
        grows = F.col("blocks") > width
        state = stored(parted.select("group", "blocks", "block", F.when(grows, F.sha2(F.concat("left", "own", "right"), 256)).otherwise(F.col("own")).alias("digest"),
                                     F.when(grows, F.concat("path", F.array(F.struct("left", "right")))).otherwise(F.col("path")).alias("path")))
        width *= FANOUT
    return state.select("group", "block", F.col("digest").alias("top"), "path")


def _trees(leaves: DataFrame, height: int) -> tuple[DataFrame, DataFrame]:
    """Build a tree over each group's leaves (columns group, key, leaf and row).

    Returns the blocks with their leaves, and for each block the group's root
    (top) and the siblings on the way from the block to it.
    """
    placed = running_totals(leaves, [F.col("key"), F.col("leaf")], group="group", name="place")
    blocks = (placed.groupBy("group", F.floor(F.col("place") / FANOUT ** height).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("place", "leaf", "row"))).alias("leaves")))
    blocks = stored(blocks)
    numbers = blocks.groupBy(F.col("group").alias("of")).agg(F.count("*").alias("blocks"))
    blocks = blocks.join(numbers, F.col("group").eqNullSafe(F.col("of"))).drop("of").withColumn("alone", F.col("blocks") == 1)
    rooted = _map_blocks(blocks, height, "digest string", lambda levels: pa.array([levels[-1][0]]))
    return blocks, _exchange(stored(rooted.select("group", "block", "blocks", "digest")))


def _with_paths(blocks: DataFrame, tops: DataFrame, height: int) -> DataFrame:
    """One row per leaf: its row and leaf, the columns of ``tops``, and the whole path."""
    def listed(levels):
        paths = _siblings(levels)
        return pa.ListArray.from_arrays(pa.array([0, len(paths)], pa.int32()), paths)

    upper = tops.withColumnsRenamed({"group": "of", "block": "at", "path": "upper"})
    joined = blocks.join(upper, F.col("group").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))).drop("of", "at")
    rest = [c for c in upper.columns if c not in ("of", "at", "upper")]
    each = _map_blocks(joined, height, f"lower array<{SIBLINGS}>", listed).select(*rest, "upper", F.inline(F.arrays_zip("leaves", "lower")))
    return each.select("leaves.row", "leaves.leaf", *rest, F.concat("lower", "upper").alias("path"))


def build_manifest(docs: DataFrame, columns: Sequence[str], key: str = "doc_id", group: str = "source",
                   carry: Sequence[str] = ("doc_id",), height: int = 6) -> DataFrame:
    """Hash all rows into one root and give each row the proof that it belongs there.

    A leaf is the :func:`row_digest` of ``columns``. Leaves ascend by ``key``
    within their ``group``; every three neighbours, or what is left at the end
    of a level, have one parent, until one digest is left, the subroot. The
    subroots, in the order of their groups, form the last tree in the same way.
    One task hashes the lowest ``height`` levels above FANOUT ** height leaves.

    Returns the columns ``carry`` (of types that can be sorted), leaf, path
    (the siblings to the left and right on each level, from the leaf to the
    root), subroot and root; :func:`folded` recomputes the root. A null key or
    group comes first. Rows that share a key are in the order of their leaves,
    and equal rows are leaves of their own. An empty table gives no rows.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in carry])
    leaves = stored(docs.select(F.col(f"`{group}`").alias("group"), F.col(f"`{key}`").alias("key"), row_digest(columns).alias("leaf"), row.alias("row")))
    blocks, tops = _trees(leaves, height)
    subroots = tops.where("block = 0").select(F.lit(0).alias("group"), F.col("group").alias("key"), F.col("top").alias("leaf"), F.struct("group").alias("row"))
    above = _with_paths(*_trees(subroots, height), height).select(F.col("row.group").alias("of"), F.col("top").alias("root"), F.col("path").alias("above"))
    ways = stored(tops.join(above, F.col("group").eqNullSafe(F.col("of"))).select(
        "group", "block", F.col("top").alias("subroot"), "root", F.concat("path", "above").alias("path")))
    return _with_paths(blocks, ways, height).select("row.*", "leaf", "path", "subroot", "root")

"""A Merkle manifest of a dataset, with the proof that ties each row to its root.

Every row is a leaf. The leaves of a group, in order, are hashed in runs of
``arity`` until one hash, the group's subroot, is left; the subroots, in order
of their groups, give the dataset's root in the same way.

Each leaf's rank in its group is written as digit columns. Grouping by all
digits but the last joins the leaves of a run into one nested struct, grouping
by one digit less joins those, and so on up to a block of bounded size. A block
is one row then, and holds its whole tree, so its leaves' proofs are read off
the nested structs. Block hashes are rolled up in the same way, and only the
short path above each block is attached to it by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorestream.workspace import reliable_checkpoint

#: Most digits that one roll-up groups away: a block holds at most ``arity ** MAX_LEVELS`` leaves.
MAX_LEVELS = 8
#: Up to this many groups, their paths are sent to every task instead of shuffled.
MANY_GROUPS = 10_000
#: A proof: the siblings on either side of each node on the way up, their hashes joined.
PROOF = "array<struct<before:string,after:string>>"


def digest_of(*values: Column) -> Column:
    """SHA-256 in hex of the values: ``-`` for a null, else the length in UTF-8 bytes, a colon and the value."""
    texts = [value.cast("string") for value in values]
    parts = [
        F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))
        for text in texts
    ]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's hash gives together with the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 in hex of all sibling hashes of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank``, the place of a row in its ``group`` from 0, and ``size``, the rows of the group.

    Rows are sorted in ranges, which may cut a large group into many. Only
    the row counts of each range, by group, are summed up in order.
    """
    spread = rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    placed = reliable_checkpoint(spread).select("*", F.monotonically_increasing_id().alias("place"))
    placed = placed.withColumn("part", F.shiftright("place", 33))
    runs = placed.groupBy("part", "group").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("group")
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "part", "group", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("offset"), F.sum("n").over(group).alias("size")
    )
    return placed.join(runs, ["part", "group"]).select(*rows.columns, (F.col("offset") + F.col("place")).alias("rank"), "size")


def _levels(largest: int, arity: int) -> int:
    """Digits to group away where the largest group has ``largest`` nodes; one at least."""
    return next((level for level in range(1, MAX_LEVELS) if arity**level >= largest), MAX_LEVELS)


def _nested(nodes: DataFrame, arity: int, levels: int) -> DataFrame:
    """Join nodes of ``(group, rank, size, hash, row)`` into one row per block: ``(group, block, size, hash, node)``."""
    digits = [f"digit_{level}" for level in range(levels)]
    rank = F.col("rank")
    nodes = nodes.select(
        "group",
        "size",
        F.floor(rank / F.lit(arity**levels)).alias("block"),
        *[F.floor(rank / F.lit(arity**level) % F.lit(arity)).cast("int").alias(digit) for level, digit in enumerate(digits)],
        "hash",
        F.col("row").alias("node"),
    ).repartition("group", "block")
    for level, digit in enumerate(digits):
        above = ["group", "size", "block", *digits[level + 1 :]]
        run = F.sort_array(F.collect_list(F.struct(F.col(digit).alias("digit"), "hash", "node")))
        nodes = nodes.groupBy(*above).agg(run.alias("node"))
        # A group that is down to one node before this level keeps that node as it is.
        joined = F.sha2(F.array_join(F.col("node.hash"), ""), 256)
        hashed = F.when(F.col("size") > arity**level, joined).otherwise(F.col("node.hash")[0])
        nodes = nodes.select(*above, hashed.alias("hash"), "node")
    return nodes


def _leaves(node: Column, arity: int, level: int) -> Column:
    """All leaves below a nested node as an array of ``(row, proof)``."""

    def below(child: Column, place: Column) -> Column:
        hashes = node["hash"]
        step = F.struct(
            F.array_join(F.slice(hashes, F.lit(1), place), "").alias("before"),
            F.array_join(F.slice(hashes, place + 2, F.lit(arity)), "").alias("after"),
        )
        steps = F.filter(F.array(step), lambda _: F.col("size") > arity ** (level - 1))
        if level == 1:
            return F.array(F.struct(child["node"].alias("row"), steps.alias("proof")))
        return F.transform(
            _leaves(child["node"], arity, level - 1),
            lambda leaf: F.struct(leaf["row"].alias("row"), F.concat(leaf["proof"], steps).alias("proof")),
        )

    return F.flatten(F.transform(node, below))


def _with_proofs(blocks: DataFrame, paths: DataFrame, arity: int, levels: int) -> DataFrame:
    """``(group, row, proof, top)`` of every leaf, from its block and the path above that."""
    joined = blocks.join(paths, ["group", "block"])
    leaves = joined.select("group", "path", "top", F.explode(_leaves(F.col("node"), arity, levels)).alias("leaf"))
    return leaves.select("group", "leaf.row", F.concat("leaf.proof", "path").alias("proof"), "top")


def _paths(blocks: DataFrame, arity: int, width: int, largest: int) -> DataFrame:
    """``(group, block, path, top)``: each block's path to the one hash, ``top``, that its group ends in.

    A block holds ``width`` leaves, the largest group ``largest``.
    """
    if largest <= width:
        return blocks.select("group", "block", F.array().cast(PROOF).alias("path"), F.col("hash").alias("top"))
    n_blocks, most = F.ceil(F.col("size") / F.lit(width)), -(-largest // width)
    levels = _levels(most, arity)
    nodes = blocks.select("group", F.col("block").alias("rank"), n_blocks.alias("size"), "hash", F.col("block").alias("row"))
    upper = _nested(nodes, arity, levels)
    above = _paths(upper.select("group", "block", "size", "hash"), arity, arity**levels, most)
    found = _with_proofs(upper, above, arity, levels)
    return found.select("group", F.col("row").alias("block"), F.col("proof").alias("path"), "top")


def _trees(ranked: DataFrame, arity: int) -> tuple[DataFrame, DataFrame, int]:
    """The blocks of all groups and the path above each, both written once, and the levels of a block."""
    largest = ranked.agg(F.max("size")).first()[0] or 0
    levels = _levels(largest, arity)
    blocks = reliable_checkpoint(_nested(ranked, arity, levels))
    paths = _paths(blocks.select("group", "block", "size", "hash"), arity, arity**levels, largest)
    return blocks, reliable_checkpoint(paths), levels


def build_manifest(rows: DataFrame, group: str, order: list[str], leaf: str, arity: int = 2) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows whose column ``leaf`` holds their hash.

    Leaves follow each other by ``order`` within a group, nulls first; equal
    ones by their hash. Groups follow each other by name, null first. A
    ``proof`` holds, from the leaf up, the sibling hashes ``before`` and
    ``after`` the node at each level, and none where nothing is left to join.
    Every row is kept, repeated ones included. Columns already named like the
    new ones are replaced; an empty table gives no rows.
    """
    added = ("subroot", "root", "proof")
    kept = [name for name in rows.columns if name.lower() not in added]
    sorting = [f"order_{at}" for at in range(len(order))]
    # As a struct, a null group is a key like any other.
    nodes = rows.select(
        F.struct(F.col(group).alias("name")).alias("group"),
        *[F.col(name).alias(alias) for name, alias in zip(order, sorting)],
        F.col(leaf).alias("hash"),
        F.struct(*kept).alias("row"),
    )
    blocks, paths, levels = _trees(_ranked(nodes, [*sorting, "hash"]), arity)

    subroots = paths.groupBy("group").agg(F.first("top").alias("hash"))
    named = subroots.select(F.struct(F.lit("groups").alias("name")).alias("group"), F.col("group").alias("row"), "hash")
    group_blocks, group_paths, group_levels = _trees(_ranked(named, ["row"]), arity)
    groups = _with_proofs(group_blocks, group_paths, arity, group_levels).select(
        F.col("row").alias("group"), F.col("proof").alias("group_path"), F.col("top").alias("root")
    )
    if subroots.count() <= MANY_GROUPS:
        groups = F.broadcast(groups)
    whole = paths.join(groups, "group").select("group", "block", F.concat("path", "group_path").alias("path"), F.struct("top", "root").alias("top"))
    return _with_proofs(blocks, whole, arity, levels).select(
        *[F.col(f"row.{name}") for name in kept], F.col("top.top").alias("subroot"), F.col("top.root").alias("root"), "proof"
    )

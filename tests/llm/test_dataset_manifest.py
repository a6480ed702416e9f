"""The manifest against a tree built node by node in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from scorestream.llm import dataset_manifest


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(hashes: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top hash and each leaf's siblings on the way up."""
    proofs = [[] for _ in hashes]
    nodes = [(value, [i]) for i, value in enumerate(hashes)]
    while len(nodes) > 1:
        runs = [nodes[i : i + arity] for i in range(0, len(nodes), arity)]
        for run in runs:
            values = [value for value, _ in run]
            for at, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    proofs[leaf].append(("".join(values[:at]), "".join(values[at + 1 :])))
        nodes = [(_hash("".join(value for value, _ in run)), [leaf for _, leaves in run for leaf in leaves]) for run in runs]
    return nodes[0][0], proofs


def _expected(rows: list[tuple], arity: int) -> list[tuple]:
    groups: dict = {}
    for name, number, leaf in rows:
        groups.setdefault(name, []).append((number is not None, number or 0, leaf, number))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: _tree([leaf for _, _, leaf, _ in sorted(groups[name])], arity) for name in names}
    root, above = _tree([trees[name][0] for name in names], arity)
    result = []
    for name, path in zip(names, above):
        for (_, _, leaf, number), proof in zip(sorted(groups[name]), trees[name][1]):
            result.append((name or "", -1 if number is None else number, leaf, trees[name][0], root, proof + path))
    return sorted(result)


@pytest.mark.parametrize("arity, levels", [(2, 8), (2, 2), (3, 1)])
def test_manifest_equals_a_tree_built_node_by_node(spark, monkeypatch, arity, levels):
    monkeypatch.setattr(dataset_manifest, "MAX_LEVELS", levels)
    rows = [(name, number, _hash(f"{name}{number}")) for name, size in (("a", 37), ("é", 9), (None, 2), ("z", 1)) for number in range(size)]
    rows += [("a", 5, _hash("a5")), ("a", None, _hash("none"))]
    table = spark.createDataFrame([(*row, "old") for row in rows], "name string, number int, leaf string, root string")
    built = dataset_manifest.build_manifest(table.repartition(4), "name", ["number"], "leaf", arity)
    assert built.columns == ["name", "number", "leaf", "subroot", "root", "proof"]
    found = [
        (r.name or "", -1 if r.number is None else r.number, r.leaf, r.subroot, r.root, [(s.before, s.after) for s in r.proof])
        for r in built.collect()
    ]
    assert sorted(found) == _expected(rows, arity)


def test_only_the_original_leaf_leads_to_the_root(spark):
    rows = spark.createDataFrame([(i, f"text {i}" if i % 3 else None) for i in range(11)], "id int, text string")
    leaves = rows.select("id", F.lit(None).cast("string").alias("part"), dataset_manifest.digest_of(F.col("id"), F.col("text")).alias("leaf"))
    built = dataset_manifest.build_manifest(leaves, "part", ["id"], "leaf").withColumn("changed", F.sha2(F.lit("changed"), 256))
    original = dataset_manifest.fold(F.col("leaf"), F.col("proof")) == F.col("root")
    changed = dataset_manifest.fold(F.col("changed"), F.col("proof")) == F.col("root")
    assert built.where(original & ~changed).count() == 11
    assert leaves.where("id = 0").first().leaf == _hash("1:0-")
    assert built.where("id = 4").first().leaf == _hash("1:46:text 4")


def test_small_tables(spark):
    schema = "part string, id int, leaf string"
    assert dataset_manifest.build_manifest(spark.createDataFrame([], schema), "part", ["id"], "leaf").count() == 0
    only = dataset_manifest.build_manifest(spark.createDataFrame([("a", 1, "f0")], schema), "part", ["id"], "leaf").first()
    assert (only.subroot, only.root, only.proof) == ("f0", "f0", [])

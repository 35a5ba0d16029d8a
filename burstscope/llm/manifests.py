"""Merkle trees over a dataset, and proofs that documents belong to it, shared within each partition.

The documents of each group form a tree of hashes, and the groups' tops form one more. A
document's proof holds the siblings on its way to the root. Neighbouring documents share most
of that way, so the documents of a partition are proven together: only the nodes that they
cannot derive from one another are looked up, each once; what lies between is computed in
place, and from it every single proof.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstscope.config import ship_package
from burstscope.llm.tables import store

ARITY = 16
#: Leaves that are proven together: a whole subtree of three levels.
LEAVES_AT_ONCE = ARITY**3
#: The tree over the groups; the groups' own trees are numbered from 0.
_TOP = -1


def row_digest(*values: Column) -> Column:
    """SHA-256, in lowercase hex, of the values: each as ``length:value`` in UTF-8 bytes, null as ``-``."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def number_rows(rows: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``place`` in their group, from 0, and the group's ``size``, stored.

    Rows are ranged over all partitions, so a large group is spread out; the places continue
    from one partition to the next by the number of rows in each.
    """
    keys = [*group, *order]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = store(ranged.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "ranged-rows")
    runs = ranged.groupBy(*group, "part").agg(F.min("at").alias("first"), F.count("*").alias("held"))
    whole = Window.partitionBy(*group)
    before = F.sum("held").over(whole.orderBy("part")) - F.col("held")
    runs = runs.select(*group, "part", (before - F.col("first")).alias("shift"), F.sum("held").over(whole).alias("size"))
    return ranged.join(runs, [*group, "part"]).select(*rows.columns, (F.col("at") + F.col("shift")).alias("place"), "size")


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """Tables of the nodes ``(tree, level, place, size, hash)``, one per level; ``size`` counts the level's nodes."""
    level = leaves.select("tree", F.lit(0).alias("level"), "place", "size", "hash")
    levels = [level]
    widest = level.agg(F.max("size")).first()[0] or 0
    while widest > 1:
        parent = F.floor(F.col("place") / ARITY).alias("place")
        size = F.ceil(F.col("size") / ARITY).alias("size")
        run = F.array_sort(F.collect_list(F.struct("place", "hash")))
        grown = level.where("size > 1").groupBy("tree", parent, size).agg(run.alias("run"))
        level = store(
            grown.select("tree", F.lit(len(levels)).alias("level"), "place", "size", F.sha2(F.array_join("run.hash", ""), 256).alias("hash")),
            "tree-level",
        )
        levels.append(level)
        widest = -(-widest // ARITY)
    return levels


@dataclass(frozen=True)
class Manifest:
    """The trees of a dataset: its leaves, all nodes, the number of groups and the root (None without rows)."""

    leaves: DataFrame
    nodes: DataFrame
    groups: int
    root: str | None


def build_manifest(
    docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "source", presented: Column | None = None
) -> Manifest:
    """Trees over the rows of ``docs``, one per value of ``group_col`` (null is a value and comes first).

    A leaf is the ``row_digest`` of ``columns``; leaves ascend by id, null first, and rows
    that share an id by digest. ``presented`` is the digest of what a reader was given for
    the row; ``verify`` checks it. By default it is the leaf itself.
    """
    leaf = row_digest(*map(F.col, columns))
    rows = store(docs.select(F.col(id_col).alias("id"), F.col(group_col).alias("of"), leaf.alias("leaf"), (leaf if presented is None else presented).alias("presented")), "leaves")
    groups = number_rows(rows.select(F.col("of").alias("name")).distinct(), [], ["name"]).withColumnsRenamed({"place": "tree", "size": "groups"})
    rows = rows.join(groups, F.col("of").eqNullSafe(F.col("name"))).select("tree", "id", "leaf", "presented")
    leaves = store(number_rows(rows, ["tree"], ["id", "leaf"]), "placed-leaves")
    levels = _grow(leaves.withColumnRenamed("leaf", "hash"))
    tops = reduce(DataFrame.unionByName, [level.where("size = 1") for level in levels]).select(F.col("tree").alias("place"), "hash")
    tops = tops.join(groups.select(F.col("tree").alias("place"), F.col("groups").alias("size")), "place")
    above = _grow(tops.withColumn("tree", F.lit(_TOP).cast("long")))
    root = above[-1].select("hash").first()
    return Manifest(leaves, reduce(DataFrame.unionByName, [*levels, *above]), groups.count(), root["hash"] if root else None)


def missing_nodes(places: np.ndarray, size: int) -> list[np.ndarray]:
    """Per level, the nodes that proofs of these leaves need beyond what the leaves themselves give."""
    missing = []
    while size > 1:
        parents = np.unique(places // ARITY)
        siblings = (parents[:, None] * ARITY + np.arange(ARITY)).ravel()
        missing.append(np.setdiff1d(siblings[siblings < size], places))
        places, size = parents, -(-size // ARITY)
    return missing


def _wanted_nodes(groups: int):
    def find(leaves: pd.DataFrame) -> pd.DataFrame:
        tree, chunk = int(leaves.tree.iloc[0]), int(leaves.chunk.iloc[0])
        own = missing_nodes(leaves.place.to_numpy(), int(leaves["size"].iloc[0]))
        above = missing_nodes(np.array([tree]), groups)
        found = [(node_tree, level, place) for node_tree, levels in ((tree, own), (_TOP, above)) for level, places in enumerate(levels) for place in places]
        return pd.DataFrame(found, columns=["node_tree", "level", "node"]).assign(tree=tree, chunk=chunk)[["tree", "chunk", "node_tree", "level", "node"]]

    return find


def _digest(texts: Sequence[str]) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def _climb(nodes: dict[int, str], fetched: dict[tuple[int, int], str], size: int) -> tuple[list[dict[int, list[str]]], str]:
    """The runs of siblings above the given leaves, by parent and level, and the hash at the top."""
    runs, level = [], 0
    while size > 1:
        known = lambda place: nodes[place] if place in nodes else fetched[level, place]
        runs.append({p: [known(c) for c in range(p * ARITY, min((p + 1) * ARITY, size))] for p in {place // ARITY for place in nodes}})
        nodes = {parent: _digest(run) for parent, run in runs[-1].items()}
        size, level = -(-size // ARITY), level + 1
    return runs, nodes[0]


def _ways(runs: list[dict[int, list[str]]], above: tuple | None) -> dict[int, tuple | None]:
    """For each leaf, the siblings left and right of its way on each level, as a list linked upwards."""
    ways = {0: above}
    for level in reversed(runs):
        ways = {
            parent * ARITY + i: ("".join(run[:i]), "".join(run[i + 1 :]), ways[parent]) for parent, run in level.items() for i in range(len(run))
        }
    return ways


def _expand(groups: int):
    """Expands the shared proof of a partition's leaves and folds each presented digest up to a root."""

    def expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        tree, size = leaves["tree"][0].as_py(), leaves["size"][0].as_py()
        places = leaves["place"].to_pylist()
        own, above = {}, {}
        if len(fetched):
            for node_tree, level, place, found in zip(*(fetched[c].to_pylist() for c in ("node_tree", "level", "node", "hash"))):
                (above if node_tree == _TOP else own)[level, place] = found
        runs, subroot = _climb(dict(zip(places, leaves["leaf"].to_pylist())), own, size)
        upper, _ = _climb({tree: subroot}, above, groups)
        ways = _ways(runs, _ways(upper, None)[tree])
        proofs, folded = [], []
        for place, node in zip(places, leaves["presented"].to_pylist()):
            way, siblings = ways[place], sha256()
            while way:
                left, right, way = way
                siblings.update((left + right).encode())
                node = _digest((left, node, right))
            proofs.append(siblings.hexdigest())
            folded.append(node)
        columns = [leaves["id"], leaves["leaf"], *(pa.array(c, pa.string()) for c in ([subroot] * len(places), proofs, folded))]
        return pa.Table.from_arrays(columns, ["id", "leaf", "subroot", "proof", "folded_root"])

    return expand


def verify(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """Prove the leaves of a manifest, or the given ones of them, and check what was presented for them.

    Returns ``id``, ``leaf``, ``subroot`` (of the leaf's group), ``proof`` (the SHA-256 of the
    siblings on its way up, level by level and left to right), ``folded_root`` (where the
    presented digest and these siblings lead) and ``verified`` (whether that is the root).
    """
    leaves = manifest.leaves if leaves is None else leaves
    ship_package(leaves.sparkSession)
    leaves = leaves.withColumn("chunk", F.floor(F.col("place") / LEAVES_AT_ONCE))
    wanted = leaves.select("tree", "chunk", "place", "size").groupBy("tree", "chunk").applyInPandas(
        _wanted_nodes(manifest.groups), "tree long, chunk long, node_tree long, level int, node long"
    )
    nodes = manifest.nodes.select(F.col("tree").alias("node_tree"), "level", F.col("place").alias("node"), "hash")
    fetched = wanted.join(nodes, ["node_tree", "level", "node"])
    kind = leaves.schema["id"].dataType.simpleString()
    proven = leaves.groupBy("tree", "chunk").cogroup(fetched.groupBy("tree", "chunk")).applyInArrow(
        _expand(manifest.groups), f"id {kind}, leaf string, subroot string, proof string, folded_root string"
    )
    return proven.withColumn("verified", F.col("folded_root") == F.lit(manifest.root))

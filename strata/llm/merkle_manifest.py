"""Merkle manifest of a dataset, with proofs that are computed when they are asked for.

Every row is a leaf, every language a tree, and the roots of the trees are the
leaves of one more tree. Eight nodes make their parent. Only every third level is
stored. To prove its leaves, an aligned subtree of up to 512 stored nodes computes
the levels between again, emits the siblings on each leaf's way up, and drops them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.combine import small_side
from strata.session import materialize, read_table

#: Nodes under one parent, and how many levels lie between two that are stored.
ARITY, STRIDE = 8, 3
SPAN = ARITY**STRIDE
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*values: Column) -> Column:
    """SHA-256 (lowercase hex) of values written as byte count, colon and text, or a dash for a null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts)), 256)


def _digest(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def _levels(nodes: list[str], size: int) -> list[list[str]]:
    """An aligned subtree from its lowest nodes up to the next stored level, or to the root of its tree.

    ``size`` is the number of nodes that the whole tree has on the lowest level.
    """
    levels = [nodes]
    while len(levels) <= STRIDE and size > 1:
        nodes = [_digest(nodes[i : i + ARITY]) for i in range(0, len(nodes), ARITY)]
        levels.append(nodes)
        size = -(-size // ARITY)
    return levels


def _placed(nodes: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``nodes`` with their place in their tree (``pos``, from 0) and the tree's ``size``.

    Rows are sorted over all tasks by tree and ``order``; a task's own rows are counted where they lie,
    and only one row per task and tree is added up.
    """
    ranged = nodes.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    rows = materialize(ranged.withColumn("_at", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("_at", 33)
    runs = rows.groupBy(F.col(tree).alias("_tree"), part.alias("_part")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    one = Window.partitionBy("_tree")
    before = F.sum("_n").over(one.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("_tree", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(one).alias("size"))
    same = (rows[tree] == F.col("_tree")) & (part == F.col("_part"))
    return rows.join(small_side(runs), same).withColumn("pos", F.col("_at") + F.col("_shift")).drop("_tree", "_part", "_shift", "_at")


def _stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves of all trees (``tree, pos, size, digest`` and others) and every third level above them, up to the roots."""

    def top(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("pos")
        size = int(group["size"].iloc[0])
        levels = _levels(group["digest"].tolist(), size)
        for _ in levels[1:]:
            size = -(-size // ARITY)
        return pd.DataFrame({"tree": group["tree"].iloc[:1], "pos": group["pos"].iloc[:1] // SPAN, "size": size, "digest": levels[-1][0]})

    stored = [leaves]
    while (stored[-1].agg(F.max("size")).first()[0] or 0) > 1:
        nodes = stored[-1].select("tree", "pos", "size", "digest")
        above = nodes.groupBy("tree", F.expr(f"pos div {SPAN}")).applyInPandas(top, "tree string, pos bigint, size bigint, digest string")
        stored.append(materialize(above, "nodes"))
    return stored


def _prover(kept: list[str]) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Proves the nodes of a subtree, given the siblings above its top; columns in ``kept`` stay."""

    def prove(group: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("pos", ignore_index=True)
        levels = _levels(group["digest"].tolist(), int(group["size"].iloc[0]))[:-1]
        up = top.iloc[0]
        before, after = [], []
        for i in range(len(group)):
            left, right = [], []
            for nodes in levels:
                start = i - i % ARITY
                left.append("".join(nodes[start:i]))
                right.append("".join(nodes[i + 1 : start + ARITY]))
                i //= ARITY
            before.append([*left, *up["before"]])
            after.append([*right, *up["after"]])
        return group[kept].assign(subroot=up["subroot"], root=up["root"], before=before, after=after)

    return prove


def _proved(stored: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with ``subroot, root`` and the siblings ``before`` and ``after`` them on every level up to the root.

    ``roots`` has those of each tree's own root (``tree, subroot, root, before, after``).
    """
    above = stored[-1].select("tree", "pos").join(roots, "tree")
    for nodes in reversed(stored[:-1]):
        kept = [c for c in nodes.columns if c != "size"]
        schema = ", ".join(f"`{c}` {nodes.schema[c].dataType.simpleString()}" for c in kept)
        schema += ", subroot string, root string, before array<string>, after array<string>"
        lower = nodes.groupBy("tree", F.expr(f"pos div {SPAN}")).cogroup(above.groupBy("tree", "pos"))
        above = lower.applyInPandas(_prover(kept), schema)
        if nodes is not stored[0]:
            above = materialize(above.drop("digest"), "proofs")
    return above


def inclusion_proofs(leaves: DataFrame) -> DataFrame:
    """A proof for every leaf that it belongs to the dataset with a certain root.

    ``leaves`` has ``lang, doc_id, leaf``; another column, such as the digest of a copy, is kept. Leaves of a
    language are ordered by ``doc_id``, nulls first, then by digest; languages by their bytes, null first. Adds
    ``subroot`` (of the language), ``root``, and ``before`` and ``after``: the siblings on each level from
    the leaf to the root, as joined digests. Equal rows are leaves of their own. No leaves, no rows.
    """
    tree = F.when(F.col("lang").isNull(), "").otherwise(F.concat(F.lit("="), "lang"))
    placed = _placed(leaves.withColumn("tree", tree), "tree", ["doc_id", "leaf"])
    stored = _stored_levels(materialize(placed.withColumnRenamed("leaf", "digest"), "leaves"))
    subroots = stored[-1].select(F.lit("").alias("tree"), F.col("tree").alias("lang_tree"), "digest")
    top = _stored_levels(materialize(_placed(subroots, "tree", ["lang_tree"]), "subroots"))
    none = F.array().cast("array<string>")
    root = top[-1].select("tree", F.col("digest").alias("subroot"), F.col("digest").alias("root"), none.alias("before"), none.alias("after"))
    roots = _proved(top, root) if len(top) > 1 else root.join(top[0].drop("digest"), "tree")
    own = top[0].select(F.col("lang_tree").alias("tree"), F.col("digest").alias("subroot"))
    roots = own.join(roots.select(F.col("lang_tree").alias("tree"), "root", "before", "after"), "tree")
    proved = _proved(stored, materialize(roots, "roots")) if len(stored) > 1 else stored[0].join(roots, "tree")
    return proved.withColumnRenamed("digest", "leaf").drop("tree", "pos", "size")


def folded(leaf: Column, before: Column, after: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(F.arrays_zip(before.alias("before"), after.alias("after")), leaf, lambda own, s: F.sha2(F.concat(s["before"], own, s["after"]), 256))


def verified_copies(docs: DataFrame, received: Column) -> DataFrame:
    """Whether copies of documents still belong to the dataset that ``docs`` had when its manifest was made.

    ``received`` is the text of each copy, computed from the columns of ``docs`` (those in FIELDS; others are
    ignored). Returns ``doc_id, leaf, subroot, root, proof_sha256`` (of the siblings from leaf to root),
    ``folded_root`` (that of the copy) and ``verified``. Nulls have a digest of their own.
    """
    own = [F.col(c) for c in FIELDS]
    copy = [received if c == "text" else F.col(c) for c in FIELDS]
    leaves = docs.select("doc_id", "lang", leaf_digest(*own).alias("leaf"), leaf_digest(*copy).alias("copy"))
    proved = inclusion_proofs(materialize(leaves, "leaves"))
    siblings = F.array_join(F.zip_with("before", "after", lambda a, b: F.concat(a, b)), "")
    found = proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.col("copy"), F.col("before"), F.col("after")).alias("folded_root")
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document proved against the root of ``documents``, a third of them after a change of case.

    The changed copies show that the proof finds them: their text has lost its capitals from A to Z.
    """
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate("text", capitals, capitals.lower())
    return verified_copies(read_table(spark, root, "documents"), F.when(changed, lowered).otherwise(F.col("text")))

"""A signed-for dataset: one root digest over all rows, and a proof for each row.

The rows of each group, in order of their key, are the leaves of a Merkle
tree; the groups' roots are the leaves of a last tree, whose root names the
whole dataset. Whoever holds the root can check a single row with its proof,
the digests beside its way up, without reading any other row.

Proofs are found by pointer jumping. Every node knows the siblings on its way
to its parent. Joining each node with the ancestor that it points to doubles
the distance and strings both parts together, so a tree of 30 levels takes
five joins, and each join needs only every second of the levels left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tillflow.llm.common import number_rows, store

NO_SIBLINGS = "array<struct<before: binary, after: binary>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256, in hex, of fields that are each written as length, colon and text, or as ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts
    )), 256)


def as_hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def grow_trees(leaves: DataFrame, arity: int) -> tuple[DataFrame | None, DataFrame]:
    """The runs of siblings at every height, and each tree's top.

    ``leaves`` has tree, position, n (leaves of the tree) and digest (binary).
    Runs: tree, height of the siblings, position of their parent, and run, the
    siblings' digests. Tops: tree and digest. Up to ``arity`` nodes that follow
    one another have one parent; a lone node at the end has one of its own.
    """
    level = leaves.select("tree", "position", "n", "digest")
    most = leaves.agg(F.max("n")).first()[0] or 0
    runs, tops, height = [], [level.where("n = 1")], 0
    while most > 1:
        run = F.transform(F.array_sort(F.collect_list(F.struct("position", "digest"))), lambda node: node["digest"])
        runs.append(store(
            level.where("n > 1").groupBy("tree", F.floor(F.col("position") / arity).alias("position"), "n")
            .agg(run.alias("run")).withColumn("height", F.lit(height))
        ))
        parent = F.unhex(F.sha2(F.array_join(F.transform("run", as_hex), ""), 256))
        level = runs[-1].select("tree", "position", F.ceil(F.col("n") / arity).alias("n"), parent.alias("digest"))
        tops.append(level.where("n = 1"))
        most, height = -(-most // arity), height + 1
    whole = lambda parts: parts[0] if len(parts) == 1 else whole(parts[: len(parts) // 2]).unionByName(whole(parts[len(parts) // 2:]))
    return whole(runs).drop("n") if runs else None, whole(tops).select("tree", "digest")


def siblings(run: Column, place: Column) -> Column:
    """The digests before and after the node at ``place`` (from 0) of its run."""
    joined = lambda part: F.aggregate(part, F.lit(b""), lambda all_, one: F.concat(all_, one))
    return F.struct(
        joined(F.slice(run, F.lit(1), place)).alias("before"),
        joined(F.slice(run, place + 2, F.size(run))).alias("after"),
    )


def find_proofs(leaves: DataFrame, runs: DataFrame | None, arity: int) -> DataFrame:
    """Add ``proof`` to ``leaves``: the siblings of the leaf and of each of its ancestors below the top."""
    if runs is None:
        return leaves.withColumn("proof", F.array().cast(NO_SIBLINGS))
    parent = F.floor(F.col("position") / arity)
    first = runs.where("height = 0").select("tree", F.col("position").alias("up"), "run")
    bottom = leaves.withColumn("up", parent).join(first, ["tree", "up"], "left").select(
        *leaves.columns, "up", F.lit(0).alias("height"),
        F.when(F.col("run").isNull(), F.array().cast(NO_SIBLINGS))
        .otherwise(F.array(siblings(F.col("run"), (F.col("position") % arity).cast("int")))).alias("proof"),
    )
    inner = runs.where("height > 0").select(
        "tree", "height", F.col("position").alias("up"), "run", F.posexplode("run").alias("place", "digest")
    ).select(
        "tree", "height", (F.col("up") * arity + F.col("place")).alias("position"), "up",
        F.array(siblings(F.col("run"), F.col("place"))).alias("proof"),
    )
    nodes, reach, heights = bottom.unionByName(inner, allowMissingColumns=True), 1, runs.agg(F.max("height")).first()[0] + 1
    while reach < heights:
        nodes = store(nodes)
        farther = nodes.where(F.col("height") % (2 * reach) == reach).select(
            F.col("tree").alias("_tree"), (F.col("height") - reach).alias("_height"), F.col("position").alias("_at"),
            F.col("up").alias("_up"), F.col("proof").alias("_proof"),
        )
        near = nodes.where(F.col("height") % (2 * reach) == 0)
        met = (near["tree"] == farther["_tree"]) & (near["height"] == farther["_height"]) & (near["up"] == farther["_at"])
        nodes = near.join(farther, met, "left").withColumns({
            "up": F.coalesce("_up", "up"),
            "proof": F.when(F.col("_proof").isNull(), F.col("proof")).otherwise(F.concat("proof", "_proof")),
        }).drop("_tree", "_height", "_at", "_up", "_proof")
        reach *= 2
    return nodes.where("height = 0").select(*leaves.columns, "proof")


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest (hex) and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(
        F.concat(as_hex(beside["before"]), node, as_hex(beside["after"])), 256
    ))


def proof_text(proof: Column) -> Column:
    """All digests of a proof in hex, from the leaf's siblings upwards, each level from left to right."""
    return F.array_join(F.transform(proof, lambda beside: F.concat(as_hex(beside["before"]), as_hex(beside["after"]))), "")


def build_manifest(
    rows: DataFrame, key: str, group: str, fields: Sequence[str], received: dict[str, str] | None = None, arity: int = 3
) -> DataFrame:
    """Per row: its key, leaf, subroot (its group's root), root, proof, folded_root and verified.

    ``fields`` are the columns that a leaf signs for. ``received`` names
    columns that hold a field as it arrived elsewhere: folded_root is computed
    from those, and verified says whether it equals the root.

    Null keys come first in their group and a null group comes first of all.
    Rows that share a key are ordered by their leaves, and each has its own
    proof. An empty table has no rows and no root.
    """
    arrived = [rows[(received or {}).get(field, field)] for field in fields]
    leaf = F.unhex(leaf_digest(*(rows[field] for field in fields)))
    leaves = number_rows(rows.select(
        rows[key].alias("key"), F.coalesce(F.concat(F.lit("="), rows[group].cast("string")), F.lit("")).alias("tree"),
        leaf.alias("digest"), F.unhex(leaf_digest(*arrived)).alias("arrived") if received else leaf.alias("arrived"),
    ), "tree", ["key", "digest"])
    runs, tops = grow_trees(leaves, arity)
    tops = store(tops.select(F.col("tree").alias("name"), "digest", F.lit("").alias("tree")))
    groups = number_rows(tops, "tree", ["name"])
    upper, root = grow_trees(groups, arity)
    groups = find_proofs(groups, upper, arity).join(root.select("tree", F.col("digest").alias("root")), "tree").select(
        F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("proof").alias("_above")
    )
    found = find_proofs(leaves.select("key", "tree", "position", "digest", "arrived"), runs, arity).join(store(groups), "tree")
    return found.select(
        F.col("key").alias(key), as_hex(F.col("digest")).alias("leaf"), as_hex(F.col("subroot")).alias("subroot"),
        as_hex(F.col("root")).alias("root"), F.concat("proof", "_above").alias("proof"), as_hex(F.col("arrived")).alias("_arrived"),
    ).withColumn("folded_root", fold_proof(F.col("_arrived"), F.col("proof"))).drop("_arrived").withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )

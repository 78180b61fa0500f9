"""A manifest of all documents that proves each one by a short chain of hashes.

Documents are the leaves of one tree per source, and the sources' roots are the
leaves of a tree on top.  Up to FANOUT consecutive nodes form a run, and the
hash of their digests is the node above.  A document is proved by the digests
beside its way to the root.

The ways are found by pointer jumping: every inner node starts with its parent
as known ancestor and with the digests beside it, and each self-join doubles
the distance to the ancestor and joins the digests up.  After a logarithmic
number of rounds all reach the root, however tall the trees are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.tables import Scratch, stored

FANOUT = 16
TOP = -1
"""Tree number of the tree over the sources; its lowest nodes are the sources' roots."""
STEPS = "array<struct<left:string,right:string>>"


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_digest(*columns: Column) -> Column:
    """Digest of one row: each value as its length in UTF-8 bytes, a colon and
    the value, or ``-`` if null, so that no two rows give the same text."""
    texts = [column.cast("string") for column in columns]
    return digest(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]))


def beside(digests: Column, place: Column) -> Column:
    """The digests of a run before and after one of its places (from 0)."""
    after = F.slice(digests, place + 2, F.lit(FANOUT))
    return F.struct(F.array_join(F.slice(digests, F.lit(1), place), "").alias("left"), F.array_join(after, "").alias("right"))


def proof_text(proof: Column) -> Column:
    """All digests of a proof, from the leaf's neighbours up, left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda below, step: digest(F.concat(step["left"], below, step["right"])))


def numbered_leaves(scratch: Scratch, leaves: DataFrame) -> DataFrame:
    """Number the leaves of every source by id, and the sources (null first).

    Spark deals the leaves to ranges; a leaf's number is its place in the range
    plus the source's leaves in earlier ranges, so no source is one task's."""
    ordered = leaves.repartitionByRange("source", "id").sortWithinPartitions("source", "id", "hash")
    placed = scratch.keep(ordered.withColumn("place", F.monotonically_increasing_id()))
    # The upper bits of the place number the range.
    task = F.shiftright("place", 33)
    stretches = placed.groupBy("source", task.alias("task")).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    own = Window.partitionBy("source")
    stretches = stretches.withColumn("before", F.sum("rows").over(own.orderBy("task")) - F.col("rows")).withColumn("nodes", F.sum("rows").over(own))
    trees = stretches.select(F.col("source").alias("of")).distinct().withColumn("tree", F.row_number().over(Window.orderBy("of")).cast("long") - 1)
    stretches = scratch.keep(stretches.join(trees, F.col("source").eqNullSafe(F.col("of"))).drop("of"))
    bounds = stretches.select(F.col("source").alias("of"), F.col("task").alias("at"), "first", "before", "nodes", "tree")
    return placed.join(bounds, F.col("source").eqNullSafe(F.col("of")) & (task == F.col("at"))).withColumn("pos", F.col("place") - F.col("first") + F.col("before"))


def node(tree: Column, level: int, pos: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), F.lit(level).alias("level"), pos.cast("long").alias("pos"))


def climb(scratch: Scratch, nodes: DataFrame, most: int, level: int, top: bool) -> tuple[DataFrame, list[DataFrame]]:
    """Hash runs upwards until every tree has one node.

    ``nodes`` holds node, tree, pos, nodes (how many the tree has there) and
    hash; ``most`` is the largest such number.  Returns the trees' last nodes
    and, for each node below, its parent and what stands beside it."""
    done, links = [nodes.where("nodes = 1")], []
    while most > 1:
        member = F.struct("pos", "hash", "node")
        above = (F.floor(F.col("pos") / FANOUT).alias("pos"), F.ceil(F.col("nodes") / FANOUT).alias("nodes"))
        runs = nodes.where("nodes > 1").groupBy("tree", *above).agg(F.array_sort(F.collect_list(member)).alias("members"))
        level, most = level + 1, -(-most // FANOUT)
        name = node(F.col("tree"), level, F.col("pos"))
        if not top:
            name = F.when(F.col("nodes") == 1, node(F.lit(TOP), 0, F.col("tree"))).otherwise(name)
        runs = scratch.keep(runs.withColumns({"node": name, "hash": digest(F.array_join("members.hash", ""))}))
        nodes = runs.select("node", "tree", "pos", "nodes", "hash")
        done.append(nodes.where("nodes = 1"))
        each = runs.select(F.col("node").alias("ancestor"), F.col("members.hash").alias("digests"), F.posexplode("members").alias("place", "member"))
        links.append(each.select(F.col("member.node").alias("node"), "ancestor", F.array(beside(F.col("digests"), F.col("place"))).alias("path")))
    return reduce(DataFrame.unionAll, done), links


def height(nodes: int) -> int:
    """Levels above a run of ``nodes`` leaves."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


def ways_to_root(scratch: Scratch, links: list[DataFrame], levels: int, spark: SparkSession) -> DataFrame:
    """node and path: what stands beside each inner node's way to the root."""
    if not links:
        return spark.createDataFrame([], f"node struct<tree:bigint,level:int,pos:bigint>, path {STEPS}")
    ways = scratch.keep(reduce(DataFrame.unionAll, links))
    for _ in range(math.ceil(math.log2(max(levels, 1)))):
        further = ways.select(F.col("node").alias("ancestor"), F.col("ancestor").alias("next"), F.col("path").alias("rest"))
        path = F.when(F.col("rest").isNull(), F.col("path")).otherwise(F.concat("path", "rest"))
        ways = scratch.keep(ways.join(further, "ancestor", "left").select("node", F.coalesce("next", "ancestor").alias("ancestor"), path.alias("path")))
    return ways.select("node", "path")


def prove_documents(docs: DataFrame, leaf: Column, id_col: str = "doc_id", source: str = "source", carried: Sequence[Column] = ()) -> DataFrame:
    """Build the manifest of all documents and the proof of each.

    ``leaf`` is the digest of a row.  Returns ``id_col``, ``source``, leaf,
    subroot (of the source), root, proof (what stands left and right of the way
    at every level) and the columns in ``carried``.  Leaves are ordered by id
    and, for repeated ids, by digest; null ids come first, and documents
    without a source form one source.  A source's lone document is its subroot.
    An empty table gives no rows.  The proofs are put together when the result
    is read and never stored."""
    spark = docs.sparkSession
    with Scratch(spark, "manifest") as scratch:
        picked = docs.select(F.col(id_col).alias("id"), F.col(source).alias("source"), leaf.alias("hash"), F.struct(F.lit(0).alias("_"), *carried).alias("carried"))
        leaves = numbered_leaves(scratch, scratch.keep(picked))
        member = F.struct("pos", "hash", "id", "carried")
        run = leaves.groupBy("source", "tree", F.col("nodes").alias("leaves"), F.floor(F.col("pos") / FANOUT).alias("pos")).agg(F.array_sort(F.collect_list(member)).alias("members"))
        nodes = F.ceil(F.col("leaves") / FANOUT)
        name = F.when(nodes == 1, node(F.lit(TOP), 0, F.col("tree"))).otherwise(node(F.col("tree"), 1, F.col("pos")))
        # A lone leaf is not hashed again.
        above = F.when(F.col("leaves") == 1, F.col("members.hash")[0]).otherwise(digest(F.array_join("members.hash", "")))
        runs = stored(run.withColumns({"nodes": nodes, "node": name, "hash": above}), "manifest-runs")
        size = runs.agg(F.max("leaves").alias("leaves"), F.max("tree").alias("last")).first()
        most, sources = -(-(size["leaves"] or 0) // FANOUT), (size["last"] or 0) + 1
        subroots, links = climb(scratch, runs.select("node", "tree", "pos", "nodes", "hash"), most, 1, top=False)
        subroots = stored(subroots.select("tree", "hash"), "manifest-subroots")
        lowest = subroots.select(node(F.lit(TOP), 0, F.col("tree")).alias("node"), F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("pos"), F.lit(sources).cast("long").alias("nodes"), "hash")
        last, more = climb(scratch, lowest, sources, 0, top=True)
        ways = stored(ways_to_root(scratch, links + more, height(most) + height(sources), spark), "manifest-ways")
        root = last.select("hash").first()
    found = runs.join(ways, "node", "left").join(subroots.select("tree", F.col("hash").alias("subroot")), "tree")
    each = found.select("source", "leaves", "subroot", "path", F.col("members.hash").alias("digests"), F.posexplode("members").alias("place", "member"))
    own = F.when(F.col("leaves") > 1, F.array(beside(F.col("digests"), F.col("place")))).otherwise(F.array().cast(STEPS))
    return each.select(
        F.col("member.id").alias(id_col),
        F.col("source").alias(source),
        F.col("member.hash").alias("leaf"),
        "subroot",
        F.lit(root["hash"] if root else None).cast("string").alias("root"),
        F.concat(own, F.coalesce("path", F.array().cast(STEPS))).alias("proof"),
        F.col("member.carried").alias("carried"),
    ).select(id_col, source, "leaf", "subroot", "root", "proof", "carried.*").drop("_")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every row of ``documents``, and try to pass off changed texts.

    For about a fifth of the documents, the capitals A-Z of the text are
    lower-cased before the check; those whose text this changes must fail."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    others = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    shown = F.when(tampered, leaf_digest(*others, F.translate("text", capitals, capitals.lower())))
    proved = prove_documents(docs, leaf_digest(*others, F.col("text")), carried=[shown.alias("shown")])
    folded = fold(F.coalesce("shown", "leaf"), F.col("proof")).alias("folded_root")
    found = proved.select("doc_id", "leaf", "subroot", "root", digest(proof_text(F.col("proof"))).alias("proof_sha256"), folded)
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))

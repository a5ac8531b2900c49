"""Iterative graph resolution on DataFrames.

Both operators iterate joins and aggregates until a fixpoint; each round
cuts the lineage with a reliable ``checkpoint()`` into the shared
checkpoint folder, so a lost executor only recomputes one round and the
plan does not grow with the number of rounds.

- ``resolve_roots``: follow parent pointers to the top of each chain by
  pointer doubling (O(log depth) rounds). Chains that never reach a root
  (cycles, or paths into cycles) get NULL.
- ``connected_components``: root hooking with pointer jumping over a
  bipartite node/attribute edge list; the label of each component is its
  smallest node id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.sources.tables import ensure_checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def resolve_roots(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Top ancestor and depth of every node.

    ``nodes`` has one column ``node``; ``edges`` has ``node`` and ``parent``
    with at most one parent per node, and every parent is a node. Returns
    ``node``, ``root`` and ``depth`` (NULL root and depth for nodes whose
    chain revisits a node).
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = nodes.select("node").distinct()
    e = edges.select("node", "parent").filter(F.col("parent").isNotNull())
    # state: current pointer and steps taken; resolved when the pointer has no parent
    state = (
        nodes.join(e, "node", "left")
        .select(
            "node",
            F.coalesce("parent", "node").alias("ptr"),
            F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("steps"),
        )
    )
    has_parent = e.select(F.col("node").alias("ptr")).withColumn("ptr_has_parent", F.lit(True))
    state = _cut(
        state.join(has_parent, "ptr", "left").select(
            "node", "ptr", "steps", F.coalesce("ptr_has_parent", F.lit(False)).alias("open")
        )
    )
    resolved_before = state.filter(~F.col("open")).count()
    # Each round doubles the distance covered; a round that resolves no new
    # node means every open node sits on or behind a cycle.
    while True:
        hop = state.select(
            F.col("node").alias("ptr"),
            F.col("ptr").alias("ptr2"),
            F.col("steps").alias("steps2"),
            F.col("open").alias("open2"),
        )
        nxt = state.join(hop, "ptr", "left").select(
            "node",
            F.when(F.col("open"), F.col("ptr2")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(F.col("open"), F.col("steps") + F.col("steps2")).otherwise(F.col("steps")).alias("steps"),
            F.when(F.col("open"), F.col("open2")).otherwise(F.lit(False)).alias("open"),
        )
        state = _cut(nxt)
        resolved = state.filter(~F.col("open")).count()
        if resolved == resolved_before:
            break
        resolved_before = resolved
    return state.select(
        "node",
        F.when(~F.col("open"), F.col("ptr")).alias("root"),
        F.when(~F.col("open"), F.col("steps")).cast("int").alias("depth"),
    )


def _jump_to_roots(labels: DataFrame) -> DataFrame:
    """Pointer jumping: replace each label by its label's label until every label is a root."""
    while True:
        hop = labels.select(F.col("node").alias("label"), F.col("label").alias("label2"))
        nxt = labels.join(hop, "label", "left").select("node", F.coalesce("label2", "label").alias("label"))
        nxt = _cut(nxt)
        moved = nxt.join(labels.withColumnRenamed("label", "old"), "node").filter(F.col("label") != F.col("old")).count()
        labels = nxt
        if moved == 0:
            return labels


def connected_components(links: DataFrame) -> DataFrame:
    """Components of nodes linked through shared attributes.

    ``links`` has ``node`` and ``attr`` (attr may be NULL: the node is then
    alone unless other links join it). Returns ``node`` and ``component``,
    the smallest node id of its component.

    Each round hooks roots: every attribute proposes the smallest label of
    its nodes to the roots of those nodes, a root adopts the smallest
    proposal below its own id, and pointer jumping then flattens the trees.
    Labels only decrease and always name a node of the same component, so
    the rounds stop when no root moves; the number of rounds grows with the
    logarithm of the component size, not with its diameter.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    edges = _cut(links.filter(F.col("attr").isNotNull()).select("node", "attr").distinct())
    labels = _cut(links.select("node").distinct().withColumn("label", F.col("node")))
    while True:
        with_label = edges.join(labels, "node")
        attr_min = with_label.groupBy("attr").agg(F.min("label").alias("amin"))
        proposals = (
            with_label.join(attr_min, "attr")
            .filter(F.col("amin") < F.col("label"))
            .groupBy(F.col("label").alias("node"))
            .agg(F.min("amin").alias("proposal"))
        )
        hooked = labels.join(proposals, "node", "left").select(
            "node", F.least("label", F.coalesce("proposal", "label")).alias("label")
        )
        hooked = _cut(hooked)
        changed = hooked.join(labels.withColumnRenamed("label", "old"), "node").filter(F.col("label") != F.col("old")).count()
        labels = _jump_to_roots(hooked)
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))

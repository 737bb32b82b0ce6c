"""Connected components of the phone-device graph.

Phones and devices seen in the same activation are linked; a component is an
identity group.  Components are found with the alternating large-star /
small-star edge rewrites of Kiveris et al. (2014), each round a pair of
grouped joins, until the edge set forms stars.  A union-find inside each task
first collapses what that task can see, so fewer rounds remain.  Every round's edges are
stored in the shared checkpoint folder, so lineage stays short and a lost
executor recomputes one round at most.  At the fixed point every node is
linked to the smallest node of its component.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.session import cut_lineage

c = F.col


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(c("v").alias("u"), c("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), c("u")).alias("m"))
    return (both.join(least, "u").where(c("v") > c("u"))
            .select(c("v").alias("u"), c("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("hi"), F.least("u", "v").alias("lo"))
    least = oriented.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = oriented.join(least, "hi")
    linked = joined.where(c("lo") != c("m")).select(c("lo").alias("u"), c("m").alias("v"))
    own = joined.select(c("hi").alias("u"), c("m").alias("v"))
    return linked.unionByName(own).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Every node points at one smaller root, and no root points anywhere:
    the fixed point of the rewrites, with each star one component."""
    if edges.groupBy("u").count().where(c("count") > 1).limit(1).count():
        return False
    roots = edges.select("v").distinct()
    return roots.join(edges.select(c("u").alias("v")), "v", "left_semi").limit(1).count() == 0


def _contract_batches(batches):
    """``mapInArrow`` body: union-find over one task's edges, emitting each
    node's edge to the smallest node of its local component."""
    parent = {}
    fields = None

    def find(x):
        root = x
        while parent[root] != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    for batch in batches:
        fields = fields or batch.schema
        for u, v in zip(batch.column("u").to_pylist(), batch.column("v").to_pylist()):
            parent.setdefault(u, u)
            parent.setdefault(v, v)
            ru, rv = find(u), find(v)
            if ru != rv:
                parent[max(ru, rv)] = min(ru, rv)
    nodes = [n for n in parent if find(n) != n]
    if fields is not None and nodes:
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes, fields.field("u").type), pa.array([find(n) for n in nodes], fields.field("v").type)],
            schema=pa.schema([fields.field("u"), fields.field("v")]))


def contract_locally(edges: DataFrame, locality: Column | None = None) -> DataFrame:
    """Collapse the components each task can see into stars, keeping the
    connectivity.  ``locality`` groups edges likely to connect into the same
    task; use it only for a key with a bounded number of edges (such as a
    block of grid cells).  Without it the edges keep their partitioning, so no
    task receives more than it already had."""
    grouped = edges.select("u", "v")
    if locality is not None:
        grouped = edges.repartition(locality).select("u", "v")
    return grouped.mapInArrow(_contract_batches, grouped.schema)


def components(edges: DataFrame, locality: Column | None = None) -> DataFrame:
    """Map every node of ``edges`` (columns ``u``, ``v``, comparable) to the
    smallest node of its component: columns ``node``, ``root``.

    A local union-find per task first shrinks the graph to stars; the global
    rounds then only join what crosses tasks.  ``locality`` is passed to
    :func:`contract_locally`.
    """
    contracted = contract_locally(edges.where(c("u") != c("v")), locality)
    oriented = contracted.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    current = cut_lineage(oriented)
    while not _is_star_forest(current):
        current = cut_lineage(_small_star(_large_star(current)))
    pairs = current.select(c("u").alias("node"), c("v").alias("root"))
    roots = current.select(c("v").alias("node"), c("v").alias("root"))
    return pairs.unionByName(roots).groupBy("node").agg(F.min("root").alias("root"))


def identity_groups(acts: DataFrame) -> DataFrame:
    """Every phone and device with its group key and group sizes.

    Node ids prefix phones with '0' and devices with '1', so a component's
    smallest id is its smallest phone, or its smallest device without phones.
    """
    phone_id = F.concat(F.lit("0"), c("cliente_fone"))
    mac_id = F.concat(F.lit("1"), c("mac_hardware"))
    edges = (acts.where(c("cliente_fone").isNotNull() & c("mac_hardware").isNotNull())
             .select(phone_id.alias("u"), mac_id.alias("v")).distinct())
    nodes = (acts.where(c("cliente_fone").isNotNull()).select(phone_id.alias("node"))
             .unionByName(acts.where(c("mac_hardware").isNotNull()).select(mac_id.alias("node")))
             .distinct())
    linked = components(edges)
    labelled = nodes.join(linked, "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"))
    sizes = labelled.groupBy("root").agg(
        F.count_if(F.substring("node", 1, 1) == "0").alias("group_phones"),
        F.count_if(F.substring("node", 1, 1) == "1").alias("group_macs"))
    return labelled.join(sizes, "root").select(
        F.when(F.substring("node", 1, 1) == "0", F.lit("phone")).otherwise(F.lit("mac"))
        .alias("node_type"),
        F.expr("substring(node, 2)").alias("node"),
        F.expr("substring(root, 2)").alias("group_key"),
        "group_phones", "group_macs")

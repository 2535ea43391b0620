"""Connected components of large graphs by alternating star contractions.

Each round has two steps.  In the first, every node ties its greater
neighbours to the least node it knows; in the second, its smaller ones.  Both
keep what is connected connected.  The edges end as stars around the least
node of each component.  Long chains halve from round to round, so rounds grow
with the logarithm of a component's length, and the loop runs until nothing
changes.

The edges are written to the shared folder each round: lineage stays one round
long, and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.runtime import written


def _star(edges: DataFrame) -> DataFrame:
    """Every edge with `least`, the least node that its `u` has an edge to.

    Grouping by a second key makes Spark exchange the minimums again for the
    join, which lets it split the edges of a hot node there.
    """
    least = edges.groupBy("u", F.hash("u").alias("_spread")).agg(F.min("v").alias("least")).drop("_spread")
    return edges.join(least, "u")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of an edge between two different nodes.

    `component` is the least node connected to it.  Edges with a null end are ignored.
    """
    ends = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    current = written(ends.where("u != v").distinct(), "component-edges")
    state = None
    while True:
        digest = current.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if digest == state:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(current.select("v", "v").distinct())
        state = digest
        both = current.union(current.select("v", "u"))
        large = _star(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "least").alias("v"))
        small = _star(large).select(F.explode(F.array(F.struct("u", F.col("least").alias("v")), F.struct(F.col("v").alias("u"), F.col("least").alias("v")))).alias("e"))
        current = written(small.select("e.*").where("u != v").distinct(), "component-edges")


def component_labels(nodes: DataFrame, links: DataFrame, node: str, attribute: str) -> DataFrame:
    """(node, label) for every node: the least node it shares attributes with, transitively.

    `nodes` has a `node` column; `links` has `node` and `attribute`
    columns (nulls ignored).
    """
    links = links.select(node, attribute).where(F.col(node).isNotNull() & F.col(attribute).isNotNull()).distinct()
    least = links.groupBy(attribute, F.hash(attribute).alias("_spread")).agg(F.min(node).alias("_least")).drop("_spread")
    found = connected_components(links.join(least, attribute), node, "_least")
    everyone = nodes.select(node).where(F.col(node).isNotNull()).distinct()
    labels = everyone.join(found, everyone[node] == found["node"], "left")
    return labels.select(everyone[node], F.coalesce("component", everyone[node]).alias("label"))

"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.sources.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Labels every linked node with the smallest node it can reach.

    Takes the first two columns of ``edges`` as the two ends of undirected
    links, of any orderable type; links with a NULL end and loops are ignored.
    Returns ``node`` and ``component`` for each node that has a link to
    another node.

    Each round rewires the graph towards its smallest nodes: the larger
    neighbours of a node are linked to its smallest neighbour, then the smaller
    neighbours likewise. Distances shrink geometrically, so long chains need
    few rounds, and rounds go on until nothing changes. Every step is an
    aggregate and a join on one node, so the links of a hub are never gathered
    in one place.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    links = stored(
        edges.filter(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(), "links"
    )
    before = _fingerprint(links)
    while before[0]:
        links = stored(_link_smaller(_link_larger(links)), "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    smallest = links.groupBy("lo").agg(F.first("lo").alias("component")).select(F.col("lo").alias("node"), "component")
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(smallest)


def _link_larger(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node around it."""
    smallest = links.groupBy("hi").agg(F.min("lo").alias("least")).select(F.col("hi").alias("via"), "least")
    joined = links.join(smallest, links["lo"] == smallest["via"], "left")
    return joined.select("hi", F.coalesce("least", "lo").alias("lo")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Links each node's smaller neighbours, and the node itself, to the smallest of them."""
    smallest = links.groupBy("hi").agg(F.min("lo").alias("least")).select(F.col("hi").alias("via"), "least")
    others = links.join(smallest, links["hi"] == smallest["via"]).filter(F.col("lo") > F.col("least"))
    return (
        others.select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        .unionByName(smallest.select(F.col("via").alias("hi"), F.col("least").alias("lo")))
        .distinct()
    )


def _fingerprint(links: DataFrame) -> tuple[int, int | None]:
    """Equal for equal sets of links."""
    row = links.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("hi", "lo")).alias("x")).first()
    return row["n"], row["x"]

"""Connected components of a link table, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import drop_table, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node named in `links(a, b)`: rows (node, component), the smallest node id.

    Alternates two steps until nothing changes: every node's larger neighbours are tied to the
    smallest node it sees, then its smaller ones are. Each step keeps at most one link per node and
    neighbour, and long chains halve each time, so a few rounds are enough. The minimum per node is
    aggregated before the shuffle; the join back onto a node with very many links is an ordinary
    equi-join, which adaptive execution splits. Links with a null end and self links are ignored.
    """
    edges = write_table(_ordered(links.select("a", "b")), "links")
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _tie(both, F.col("b") > F.col("a"))
        smaller = _tie(_ordered(larger), F.lit(True))
        now = write_table(_ordered(smaller), "links")
        drop_table(edges)
        edges = now
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger id in `a`."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _tie(links: DataFrame, moved) -> DataFrame:
    """Link each chosen neighbour of `a`, and `a` itself, to the smallest id that `a` sees."""
    smallest = links.groupBy("a").agg(F.min("b").alias("seen")).select("a", F.least("a", "seen").alias("low"))
    tied = links.where(moved).join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return tied.union(smallest.select("a", F.col("low").alias("b")))

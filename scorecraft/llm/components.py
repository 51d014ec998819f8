"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


SMALL_TABLE = 1_000_000


def gather_small(table: DataFrame, rows: int = SMALL_TABLE) -> DataFrame:
    """A checkpointed ``table`` of few and short rows as one partition, a larger one as it is.

    Joins and aggregates of single partitions need no exchange.  Loops over small
    leftovers would otherwise write as many shuffle files in every step as over a
    whole corpus.  The result of what follows is the same either way.
    """
    return table.coalesce(1) if table.limit(rows + 1).count() <= rows else table


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node of ``links`` (a, b) but the roots; a root is its component's smallest node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  Every component
    becomes a star in about as many rounds as the logarithm of its size, and no
    node's neighbours are ever gathered.
    """
    def pairs(one: tuple[str, str], other: tuple[str, str]) -> Column:
        return F.inline(F.array(*[F.struct(F.col(a).alias("u"), F.col(b).alias("v")) for a, b in (one, other)]))

    edges = gather_small(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).checkpoint())
    edges, seen = edges.where("u <> v").distinct(), None
    while True:
        both = edges.select(pairs(("u", "v"), ("v", "u")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = edges.join(smallest, "u").select(pairs(("v", "m"), ("u", "m"))).where("u <> v").distinct()
        edges = gather_small(edges.checkpoint())
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state

"""Connected components of links, without gathering them anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterspark.llm.tables import written


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace one partition's links by a star for each of their components."""
    root: dict = {}

    def find(x):
        while (up := root.setdefault(x, x)) != x:
            root[x] = root[up]
            x = root[x]
        return x

    for batch in batches:
        for a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    stars = [(x, find(x)) for x in root]
    nodes, centres = zip(*[s for s in stars if s[0] != s[1]], strict=True) if any(a != b for a, b in stars) else ((), ())
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(centres, pa.int64())], names=["a", "b"])


def _lowest(links: DataFrame, towards: str) -> DataFrame:
    """Tie every neighbour of a node on one side of it, and the node itself, to the lowest node around it.

    Larger neighbours are tied to the lowest of all, smaller ones to each
    other; taking turns ends in one star per component after a few rounds.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if towards == "larger" else links
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    tied = both.join(lowest, "a")
    if towards == "larger":
        return tied.where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
    return tied.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Lowest node ``b`` reachable from each linked node ``a``, for links between numbers.

    A component's lowest node itself has no row. Links are contracted within
    their partitions first, then stars are merged across them until nothing
    changes.
    """
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = written(stars.mapInArrow(_contract, "a long, b long"), "components")
    mark = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    before = stars.agg(*mark).first()
    while before[0]:
        stars = written(_lowest(_lowest(stars, "larger"), "smaller"), "components")
        after = stars.agg(*mark).first()
        if after == before:
            break
        before = after
    return stars

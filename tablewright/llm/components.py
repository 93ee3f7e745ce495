"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.workspace import reread


def connected_components(links: DataFrame, path: str, max_rounds: int = 100) -> DataFrame:
    """``node`` and its ``component``, the smallest node it reaches, for every linked node but that smallest one.

    ``links`` has two columns of integers. Each round points nodes at the smallest neighbour, first those
    above a node and then those below it, until every node points straight at its component. Rounds are
    written under ``path``. Only minima of neighbourhoods are gathered, so a node with many links is no burden.
    Should ``max_rounds`` not be enough, the job fails: it never returns an unfinished result.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
    links = reread(links.sparkSession, links.distinct(), f"{path}/links-0")
    before = _fingerprint(links)
    for step in range(1, max_rounds + 1):
        both = links.union(links.select("component", "node"))
        lowest = both.groupBy("node").agg(F.min("component").alias("least")).select("node", F.least("node", "least").alias("least"))
        above = both.join(lowest, "node").where("component > node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        below = above.groupBy("node").agg(F.min("component").alias("least"))
        moved = above.join(below, "node").where("component != least").select(F.col("component").alias("node"), F.col("least").alias("component"))
        links = reread(links.sparkSession, moved.union(below).distinct(), f"{path}/links-{step}")
        if (after := _fingerprint(links)) == before:
            return links
        before = after
    raise RuntimeError(f"components are not complete after {max_rounds} rounds")


def _fingerprint(links: DataFrame) -> tuple:
    hashed = F.xxhash64("node", "component").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(hashed)).first())

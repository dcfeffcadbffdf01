"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labmu.session import ensure_checkpoint_dir


def _towards_least(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the least node around it."""
    both = links.union(links.select("low", "high")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    return (both.join(least, "node").where("near > node")
            .select(F.col("near").alias("high"), F.least("least", "node").alias("low"))
            .where("high <> low").distinct())


def _towards_root(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the least of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    joined = links.join(least, "high")
    return (joined.select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(least).where("high <> low").distinct())


def roots(links: DataFrame) -> DataFrame:
    """Least node of the component of every linked node that isn't the least itself.

    ``links`` has two columns of one comparable type; order, repeats and loops
    don't matter.  Returns ``node`` and ``root``.  A node with very many
    links is never gathered: its links are only aggregated and joined.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    # Written first: each step below reads the links several times.
    links = (links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high <> low")
             .distinct().checkpoint())
    before = None
    while True:
        links = _towards_root(_towards_least(links)).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links.toDF("node", "root")
        before = state

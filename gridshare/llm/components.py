"""Connected components of a link table, by alternating star contractions.

Each pass ties every node to the smallest neighbour it knows, first from the
side of the smaller nodes, then from the side of the larger ones, until every
node hangs directly on the smallest node of its component.  The passes are
joins and aggregations; no component is gathered in one task, and only two
numbers per pass reach the driver.

Every intermediate table is written and read back, not checkpointed: a checkpoint keeps
the planner's estimate of its size, which each join multiplies by the other side's.  Over
the passes that number grows to millions of digits and fills the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshare.llm.common import stored


def _tied(directed: DataFrame) -> DataFrame:
    """Tie the neighbours ``b`` of each ``a`` to the least of ``a`` and them."""
    # Both join sides are materialised, so that a node with very many
    # neighbours is split over several tasks.
    directed = stored(directed, "directed-links")
    least = stored(directed.groupBy("a").agg(F.min("b").alias("m"))
                   .select("a", F.least("a", "m").alias("m")), "least-neighbours")
    # Both grow with the links: neither is sent whole to every task.
    return directed.join(least.hint("merge"), "a")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (_tied(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .distinct())


def _small_star(links: DataFrame) -> DataFrame:
    tied = _tied(links)
    rest = tied.filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = tied.select("a", F.col("m").alias("b"))
    return own.union(rest).distinct()


def _state(links: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), digest).first())


def components(links: DataFrame) -> DataFrame:
    """Columns (node, component) for every node with a link to another node.

    ``links`` has two bigint columns; direction, repeats and self-links do not
    matter, and rows with a NULL end are no links.  ``component`` is the
    smallest node reachable.  An empty table gives an empty table."""
    first, second = links.columns
    links = stored(links.select(F.greatest(first, second).alias("a"),
                                F.least(first, second).alias("b"),
                                (F.col(first) != F.col(second)).alias("linked"))
                   .filter("linked").select("a", "b").distinct(), "links")
    state = _state(links)
    while state[0]:
        links = stored(_small_star(_large_star(links)), "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))

"""The bipartite graph of gift senders and hosts."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.operators.frames import filter_not_null
from showtally.operators.salting import SaltedFrame
from showtally.workspace import materialize_as_parquet

SENDER = "uuid"
HOST = "compere_id"


def gift_edges(gifts: DataFrame) -> DataFrame:
    """Return one edge per sender-host pair, weighted by its count of ``gifts`` in any currency."""
    return (
        filter_not_null(gifts, SENDER, HOST)
        .groupBy(SENDER, HOST)
        .agg(F.count("*").alias("gifts"))
    )


@dataclass(frozen=True)
class BipartiteSide:
    """One side of the bipartite graph: either the senders or the hosts.

    ``nodes`` holds each node's gift count (``weight``) and degree (``partners``). ``edges`` holds
    all edges of the graph, salted for joins on ``key``.
    """

    key: str
    nodes: DataFrame
    edges: SaltedFrame


@contextmanager
def gift_network(gifts: DataFrame) -> Iterator[tuple[BipartiteSide, BipartiteSide]]:
    """Yield the sender and host sides, for iterative algorithms that alternate between them."""
    edges = materialize_as_parquet(gift_edges(gifts))

    def build_nodes(key: str) -> DataFrame:
        aggregates = (F.sum("gifts").alias("weight"), F.count("*").alias("partners"))
        return materialize_as_parquet(edges.groupBy(key).agg(*aggregates))

    with SaltedFrame(edges, SENDER).pinned() as by_sender, SaltedFrame(
        edges, HOST
    ).pinned() as by_host:
        yield BipartiteSide(SENDER, build_nodes(SENDER), by_sender), BipartiteSide(
            HOST, build_nodes(HOST), by_host
        )

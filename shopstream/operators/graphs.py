"""Graph operations implemented as joins and aggregations, with salting for high-degree nodes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from shopstream.operators.joins import (
    fits_broadcast,
    find_hot_keys,
    join_group_aggregates,
    lookup_join,
    salted_join,
)
from shopstream.scratch import materialize

# Lineage is truncated after this many iterations, which bounds recomputation when an executor is lost.
ITERATIONS_PER_PLAN = 5

# Longer adjacency lists are split into chunks of roughly this many edges.
_EDGES_PER_LIST = 256

# Contraction has stalled if an iteration leaves more than this fraction of the edges.
_STALLED_SHARE = 0.75


class BipartiteGraph:
    """A bipartite graph of distinct edges that supports message passing in both directions.

    Adjacency lists are materialized for both sides, and each side's hot keys are detected once. Each pass then
    sorts and joins one row per list instead of per edge, and explodes the lists only just before aggregation.
    """

    def __init__(self, edges: DataFrame, left_col: str, right_col: str):
        self.edges = materialize(edges)
        self._lists = {
            node_col: _build_adjacency_lists(self.edges, node_col, neighbor_col)
            for node_col, neighbor_col in ((left_col, right_col), (right_col, left_col))
        }
        is_small = fits_broadcast(self.edges)
        self._hubs = {
            node_col: [] if is_small else find_hot_keys(adjacency, [node_col])
            for node_col, adjacency in self._lists.items()
        }

    def carry(self, values: DataFrame, node_col: str) -> DataFrame:
        """Join each edge with the `values` of its node in `node_col`."""
        joined = salted_join(
            self._lists[node_col],
            values,
            [node_col],
            self._hubs[node_col],
            spread_by=col("_part"),
        )
        return joined.select(
            *values.columns, inline(arrays_zip(*self.edges.drop(node_col).columns))
        )


def _build_adjacency_lists(
    edges: DataFrame, node_col: str, neighbor_col: str
) -> DataFrame:
    """Materialize one row per node and edge chunk (`_part`), with the other edge columns as parallel arrays."""
    high_degree_nodes = (
        edges.groupBy(node_col)
        .agg(count("*").alias("_degree"))
        .filter(col("_degree") > _EDGES_PER_LIST)
    )
    chunk_id = pmod(xxhash64(neighbor_col), ceil(col("_degree") / _EDGES_PER_LIST))
    chunked = join_group_aggregates(
        edges, high_degree_nodes, node_col, "_degree", "left"
    ).select(*edges.columns, chunk_id.alias("_part"))
    other_columns = edges.drop(node_col).columns
    # Repartition first: partial aggregation before the shuffle would add a second sort for little benefit.
    grouped = chunked.repartition(node_col, "_part").groupBy(node_col, "_part")
    adjacency = grouped.agg(collect_list(struct(*other_columns)).alias("_edges"))
    return materialize(
        adjacency.select(
            node_col,
            "_part",
            *(col("_edges")[name].alias(name) for name in other_columns)
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` linked to another by an edge (`a`, `b`) with a representative node of its `component`.

    Each iteration contracts the graph by merging every node into the minimum of itself and its neighbors,
    until no edges remain. Ordering nodes by name collapses star graphs quickly. When that stalls, as on
    a sorted chain, a random order is used instead, which shrinks any graph by a constant factor.
    """
    edges = _normalize_edges(edges)
    edge_count = edges.count()
    leader_mappings, seed = [], None
    while edge_count or not leader_mappings:
        leader_mappings.append(materialize(_select_leaders(edges, seed)))
        edges = _normalize_edges(
            _replace_with_leaders(edges, leader_mappings[-1], "a", "b")
        )
        previous_count = edge_count
        edge_count = edges.count()
        seed = edge_count if edge_count > _STALLED_SHARE * previous_count else None

    # Propagate labels from the smallest graph back to the largest, so the full node set is joined only once.
    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        labels = materialize(_replace_with_leaders(leaders, labels, "leader"))
    return labels.toDF("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(undirected.filter(col("a") != col("b")).distinct())


def _select_leaders(edges: DataFrame, seed: int | None) -> DataFrame:
    """Map each `node` to its `leader`: the minimum of itself and its neighbors, by name or by seeded hash."""

    def sort_key(node_col: str) -> Column:
        position = lit(0) if seed is None else xxhash64(lit(seed), node_col)
        return struct(position.alias("position"), col(node_col).alias("name"))

    min_endpoint = least(sort_key("a"), sort_key("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("first")
    )
    return candidates.groupBy("node").agg(F.min("first")["name"].alias("leader"))


def _replace_with_leaders(
    rows: DataFrame, leaders: DataFrame, *columns: str
) -> DataFrame:
    """Replace the nodes in `columns` with their leaders, leaving nodes without a leader unchanged."""
    relabeled = rows
    for column in columns:
        joined = lookup_join(
            relabeled, leaders.toDF(column, "successor"), column, "left", like=rows
        )
        relabeled = joined.withColumn(column, coalesce("successor", column)).select(
            *rows.columns
        )
    return relabeled

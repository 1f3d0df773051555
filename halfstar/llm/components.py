"""Connected components of a graph represented as an edge list."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    min_by,
    struct,
    xxhash64,
)

from halfstar.sources.scratch import materialize, get_stored_row_count, tidy


@tidy
def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to ``root``, its component's representative node.

    Each iteration contracts every node into the node with the lowest hash within two hops. This
    shrinks the graph by a constant factor in expectation and collapses a star in one iteration
    (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
    Skew from high-degree nodes is handled by partial aggregation before shuffles and by adaptive
    query execution in joins.
    """
    root_mappings = []
    edges = materialize(_symmetrize_edges(edges))
    for iteration in count():
        root_mappings.append(materialize(_best_within_two_hops(edges, iteration)))
        edges = materialize(
            _symmetrize_edges(
                _replace_with_roots(
                    _replace_with_roots(edges, "a", root_mappings[-1]),
                    "b",
                    root_mappings[-1],
                )
            )
        )
        if not get_stored_row_count(edges):
            break

    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        roots = materialize(_replace_with_roots(mapping, "root", roots))
    return roots


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directed_edges = [
        struct(col(src).alias("a"), col(dst).alias("b")) for src, dst in ("ab", "ba")
    ]
    return (
        edges.filter(col("a") != col("b"))
        .select(inline(array(*directed_edges)))
        .distinct()
    )


def _best_within_two_hops(edges: DataFrame, iteration: int) -> DataFrame:
    def select_roots(candidates: DataFrame) -> DataFrame:
        node_hash = xxhash64(lit(iteration), "b")
        return candidates.groupBy(col("a").alias("node")).agg(
            min_by("b", node_hash).alias("root")
        )

    one_hop_roots = select_roots(edges.select("a", explode(array("a", "b")).alias("b")))
    return select_roots(_replace_with_roots(edges, "b", one_hop_roots))


def _replace_with_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their roots, leaving unmatched nodes unchanged."""
    root_lookup = roots.select(col("node").alias(node_col), col("root").alias("_root"))
    return (
        df.join(root_lookup, node_col, "left")
        .withColumn(node_col, coalesce("_root", node_col))
        .drop("_root")
    )

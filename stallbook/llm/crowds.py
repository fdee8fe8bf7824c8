"""Split oversized trie nodes caused by widely shared passages, without losing any matching pair.

Texts dominated by a shared passage collide on many MinHash values, although few are similar enough to match, and
verifying their node is quadratic in its size. Prefix filtering reduces this cost: order the elements of all sets in
these nodes by ascending document frequency. Two sets with similarity t must then share an element within the first
1 - t fraction of each (Chaudhuri et al., 2006). A set whose prefix contains only rare elements therefore only needs
to be compared with the few other sets that contain them.
"""

from pyspark.sql import DataFrame

from stallbook.functions.sql import exprs
from stallbook.llm.groups import with_group_aggregates
from stallbook.storage.scratch import materialize


def split_oversized_nodes(
    oversized_nodes: DataFrame, sets: DataFrame, threshold: float, max_holders: int
) -> DataFrame:
    """Split `oversized_nodes` so that every matching pair of documents still shares a node.

    `sets` holds each document's distinct `elements`. An element found in at most `max_holders` sets is considered
    rare and becomes its own node. Returns the columns `doc_id`, `node`, `least_id` and `leaves`.
    """
    sets = materialize(sets.selectExpr("*", "size(elements) AS size"), "crowd-sets")
    postings = sets.selectExpr("doc_id", "size", "explode(elements) AS node")
    rank_expr = "row_number() OVER (PARTITION BY doc_id ORDER BY holders, node)"
    ranked_df = with_group_aggregates(
        postings, "node", "doc_id", holders="count(*)"
    ).select(exprs("*", rank=rank_expr))
    prefix_df = ranked_df.where(
        f"holders > 1 AND rank <= size - floor({threshold} * size) + 1"
    )
    prefix_df = materialize(prefix_df.select("doc_id", "node", "holders"), "rarest")

    retained_df = oversized_nodes.join(
        prefix_df.where(f"holders > {max_holders}").select("doc_id").distinct(),
        "doc_id",
        "left_semi",
    )
    members = retained_df.select("doc_id", "node").union(
        prefix_df.where(f"holders <= {max_holders}").drop("holders")
    )
    return with_group_aggregates(
        members,
        "node",
        "doc_id",
        "leaves > 1",
        least_id="min(doc_id)",
        leaves="count(*)",
    )

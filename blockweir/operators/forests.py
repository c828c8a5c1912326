"""Find roots and ancestors in a forest of parent links using pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, coalesce, col, explode, isnull

from blockweir.operators.keyed import join_lookup
from blockweir.workspace import materialize


class Forest:
    """A forest built from `parent_links`, which has one row per `node` with its `parent` (null for a root).

    Each iteration doubles the distance that the ancestor pointers span, so depth d takes about log2(d) joins.
    """

    def __init__(self, parent_links: DataFrame):
        initial_pointers = parent_links.select(
            "node",
            coalesce("parent", "node").alias("ancestor"),
            isnull("parent").alias("at_root"),
        )
        self._jumps = [materialize(initial_pointers)]
        while not self._jumps[-1].filter("NOT at_root").isEmpty():
            self._jumps.append(materialize(_jump_pointers(self._jumps[-1])))

    def roots(self) -> DataFrame:
        """Return each `node` with the `root` of its tree."""
        return self._jumps[-1].select("node", col("ancestor").alias("root"))

    def lineage(self, nodes: DataFrame) -> DataFrame:
        """Return the given nodes and all their ancestors, deduplicated by `node`."""
        visited = nodes.select("node")
        for pointers in self._jumps:
            node_and_ancestor = array_distinct(array("node", "ancestor"))
            visited = (
                visited.join(pointers, "node")
                .select(explode(node_and_ancestor).alias("node"))
                .distinct()
            )
        return visited


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    next_hops = pointers.withColumnRenamed("node", "via")
    unresolved = pointers.filter("NOT at_root").select(
        "node", col("ancestor").alias("via")
    )
    return (
        join_lookup(unresolved, next_hops, "via", "inner")
        .drop("via")
        .unionByName(pointers.filter("at_root"))
    )

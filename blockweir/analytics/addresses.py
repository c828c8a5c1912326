"""Address metrics and graph analytics over the current transactions, computed separately for each chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from blockweir.blocks.selection import BLOCK_NUMBER_KEYS, get_current_transactions
from blockweir.functions.common import lowercase_columns
from blockweir.functions.quantities import as_decimal_text, exact_sum
from blockweir.operators.graphs import connected_components, page_rank
from blockweir.operators.keyed import join_lookup
from blockweir.operators.running import with_row_numbers
from blockweir.workspace import materialize

PAGERANK_ITERATIONS = 20

_ADDRESS_KEYS = ["chain_id", "address"]
_ADDRESS_COLUMNS = ["from_address", "to_address"]


def _explode_addresses(df: DataFrame) -> DataFrame:
    """Explode each row into two, with `address` set to the sender (`sent` true) and the receiver (`sent` false)."""
    return df.selectExpr(
        "*",
        "inline(array((from_address AS address, true AS sent), (to_address AS address, false AS sent)))",
    )


def _get_transaction_values(raw_blocks: DataFrame) -> DataFrame:
    value = as_decimal_text(col("tx_value")).alias("value")
    return get_current_transactions(raw_blocks, *_ADDRESS_COLUMNS, "tx_value").select(
        *BLOCK_NUMBER_KEYS, *lowercase_columns(*_ADDRESS_COLUMNS), value
    )


def compute_value_flows(raw_blocks: DataFrame) -> DataFrame:
    """Compute each address's sent and received transaction counts and exact values, and its first and last block."""
    is_sent, value = col("sent"), col("value")
    return (
        _explode_addresses(_get_transaction_values(raw_blocks))
        .dropna(subset="address")
        .groupBy(*_ADDRESS_KEYS)
        .agg(
            count_if(is_sent).alias("sent_count"),
            count_if(~is_sent).alias("received_count"),
            exact_sum(when(is_sent, value)).alias("sent_value"),
            exact_sum(when(~is_sent, value)).alias("received_value"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
        )
    )


def build_address_graph(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the vertices (addresses with numeric IDs and in/out weights) and the weighted edges between them.

    Graph iterations then shuffle 8-byte IDs instead of addresses, and repeated transactions collapse into one edge.
    """
    address_pairs = materialize(
        transactions.dropna(subset=_ADDRESS_COLUMNS)
        .groupBy("chain_id", *_ADDRESS_COLUMNS)
        .agg(count("*").alias("weight"))
    )
    addresses = (
        _explode_addresses(address_pairs)
        .groupBy(*_ADDRESS_KEYS)
        .agg(
            expr("sum(if(sent, 0, weight))").alias("in_weight"),
            expr("sum(if(sent, weight, 0))").alias("out_weight"),
        )
    )
    vertices = with_row_numbers(addresses, _ADDRESS_KEYS, "vertex")
    edges = address_pairs
    for address_column, vertex_column in zip(_ADDRESS_COLUMNS, ["src", "dst"]):
        vertex_ids = vertices.selectExpr(
            "chain_id", f"address AS {address_column}", f"vertex AS {vertex_column}"
        )
        edges = join_lookup(edges, vertex_ids, ["chain_id", address_column], "inner")
    return vertices, edges.select("src", "dst", "weight")


def find_payment_components(raw_blocks: DataFrame) -> DataFrame:
    """Assign each address in the payment graph to its connected component, identified by its smallest address."""
    vertices, edges = build_address_graph(
        _get_transaction_values(raw_blocks).filter("value <> '0'")
    )
    labelled_vertices = materialize(
        vertices.select(*_ADDRESS_KEYS, "vertex").join(
            connected_components(edges), "vertex"
        )
    )
    components = labelled_vertices.groupBy("label").agg(
        F.min("address").alias("component"), count("*").alias("component_size")
    )
    return join_lookup(labelled_vertices, components, "label").select(
        *_ADDRESS_KEYS, "component", "component_size"
    )


def compute_pagerank(
    raw_blocks: DataFrame, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute each address's PageRank on its chain, treating every transaction as a sender-to-receiver edge."""
    vertices, edges = build_address_graph(
        get_current_transactions(raw_blocks, *_ADDRESS_COLUMNS).select(
            "chain_id", *lowercase_columns(*_ADDRESS_COLUMNS)
        )
    )
    scores = page_rank(
        vertices.withColumnRenamed("chain_id", "graph"), edges, iterations
    )
    return vertices.join(scores, "vertex").selectExpr(
        *_ADDRESS_KEYS, "score", "in_weight AS in_edges", "out_weight AS out_edges"
    )

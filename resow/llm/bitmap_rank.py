"""Rank rows by id within each group using compressed bitmaps instead of a sort.

A group's ids are stored as set bits in 64-bit words. Up to 64 adjacent words form a container,
which holds the non-empty words, a presence mask and each word's prefix count. Directories above the
containers provide each container's prefix count, so computing a rank takes two popcounts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resow.functions.sql import aliased_columns
from resow.scaling.lookup import Lookup
from resow.scaling.ordering import with_row_number
from resow.storage.scratch import staged

WORD_SHIFT = 6
CONTAINER_SHIFT = 12
# Log2 of the maximum entries per directory, regardless of the number or sparsity of the ids.
DIRECTORY_SHIFT = 13


def with_positions(df: DataFrame, ties: str) -> DataFrame:
    """Add each row's zero-based ``position`` by ``id`` in its ``group`` and group size ``width``.

    ``id`` and ``group`` must not be null. Bitmaps cannot represent duplicates, so rows in a word
    with a duplicate id are numbered by id and ``ties`` instead. The input is scanned several times.
    """
    keyed_df = df.selectExpr(
        "*",
        f"shiftright(id, {WORD_SHIFT}) AS word",
        f"shiftright(id, {CONTAINER_SHIFT}) AS node",
    )
    containers = staged(_build_containers(keyed_df))
    min_node, max_node, has_duplicates = containers.selectExpr(
        "min(node)", "max(node)", "bool_or(array_contains(words.repeats, true))"
    ).first()
    index = Lookup.of_stored(
        staged(_with_offsets(containers, min_node or 0, max_node or 0))
    )
    indexed_df = (
        index.join_to(keyed_df, ["group", "node"])
        .withColumn("entry", F.expr(f"words[{_popcount_below_sql('present', 'word')}]"))
        .selectExpr(
            *keyed_df.columns, "width", "offset + entry.before AS start", "entry"
        )
    )
    rank_sql = f"start + {_popcount_below_sql('entry.bits', 'id')} AS position"
    if not has_duplicates:
        return indexed_df.selectExpr(*df.columns, rank_sql, "width")
    unique_df = indexed_df.filter("NOT entry.repeats").selectExpr(
        *df.columns, rank_sql, "width"
    )
    fallback_df = with_row_number(
        indexed_df.filter("entry.repeats"), "turn", ["group", "word"], ["id", ties]
    )
    return unique_df.union(
        fallback_df.selectExpr(*df.columns, "start + turn - 1", "width")
    )


def _bit_mask_sql(position: str) -> str:
    return f"shiftleft(1L, int({position} & 63))"


def _popcount_below_sql(bitmap: str, position: str) -> str:
    """Return SQL that counts the set bits in ``bitmap`` below ``position`` modulo 64."""
    return f"bit_count({bitmap} & ~shiftleft(-1L, int({position} & 63)))"


def _preceding_count(partition_by: list[Column | str], order_by: str) -> Column:
    """Return the exclusive prefix sum of ``ids`` within each window partition."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("ids").over(window), F.lit(0))


def _build_containers(keyed_df: DataFrame) -> DataFrame:
    """Build bitmap containers, aggregating words map-side and merging them in the shuffle."""
    words = keyed_df.groupBy("group", "node", "word").agg(
        *aliased_columns(bits=f"bit_or({_bit_mask_sql('id')})", ids="count(*)")
    )
    entry_sql = "struct(before, bits, ids > bit_count(bits) AS repeats)"
    return (
        words.withColumn("before", _preceding_count(["group", "node"], "word"))
        .groupBy("group", "node")
        .agg(
            *aliased_columns(
                present=f"bit_or({_bit_mask_sql('word')})", ids="sum(ids)"
            ),
            *aliased_columns(words=f"sort_array(collect_list({entry_sql}))"),
        )
    )


def _with_offsets(nodes: DataFrame, min_node: int, max_node: int) -> DataFrame:
    """Add the preceding id count as ``offset`` to nodes ranging over ``[min_node, max_node]``."""
    if max_node - min_node < 1 << DIRECTORY_SHIFT:
        group_size = F.sum("ids").over(Window.partitionBy("group"))
        return nodes.withColumns(
            {"offset": _preceding_count(["group"], "node"), "width": group_size}
        )
    children = nodes.withColumn("parent", F.shiftright("node", DIRECTORY_SHIFT))
    parents = children.groupBy("group", F.col("parent").alias("node")).agg(
        *aliased_columns(ids="sum(ids)")
    )
    parent_offsets = _with_offsets(
        staged(parents), min_node >> DIRECTORY_SHIFT, max_node >> DIRECTORY_SHIFT
    )
    parent_offsets = parent_offsets.selectExpr(
        "group", "node AS parent", "offset", "width"
    )
    return (
        children.join(parent_offsets.hint("shuffle_hash"), ["group", "parent"])
        .withColumn(
            "offset", F.col("offset") + _preceding_count(["group", "parent"], "node")
        )
        .drop("parent")
    )

"""Frequent itemset mining. A basket is a row with a unique `id` and an array of distinct `items`."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.operators.joins import lookup_join, checkpoint_and_measure
from reviewloom.operators.layout import repartition_for_expansion
from reviewloom.scratch import checkpoint

ITEMS_PER_CHUNK = 64


def sort_items_by_frequency(baskets: DataFrame, min_count: int = 1) -> DataFrame:
    """Sort each basket's items by ascending frequency, dropping items found in fewer than `min_count` baskets."""
    other_cols = [name for name in baskets.columns if name != "items"]
    item = F.explode("items").alias("item")
    counts = (
        baskets.select(item).groupBy("item").count().where(F.col("count") >= min_count)
    )
    exploded = repartition_for_expansion(baskets, "id").select(*other_cols, item)
    sorted_items = F.sort_array(F.collect_list(F.struct("count", "item")))["item"]
    return (
        lookup_join(exploded, counts, ["item"])
        .groupBy(*other_cols)
        .agg(sorted_items.alias("items"))
    )


def explode_items(
    baskets: DataFrame, output_col: str, among: int | None = None
) -> DataFrame:
    """Explode all items, or the first `among`, into `output_col`. Each row's `items` keeps only the later items."""
    candidates = F.col("items") if among is None else F.slice("items", 1, among)
    exploded = baskets.select("*", F.posexplode(candidates).alias("_place", output_col))
    return exploded.withColumn(
        "items", F.slice("items", F.col("_place") + 2, F.size("items"))
    ).drop("_place")


def explode_and_repartition_items(baskets: DataFrame, output_col: str) -> DataFrame:
    """Like `explode_items`, but repartition first, splitting very large baskets into chunks across tasks."""
    chunks = baskets.withColumn(
        "_from",
        F.explode(F.sequence(F.lit(1), F.size("items"), F.lit(ITEMS_PER_CHUNK))),
    )
    chunks = chunks.withColumn(
        "items", F.slice("items", F.col("_from"), F.size("items"))
    ).drop("_from")
    return explode_items(
        checkpoint(repartition_for_expansion(chunks, *chunks.columns)),
        output_col,
        among=ITEMS_PER_CHUNK,
    )


def frequent_itemsets(baskets: DataFrame, min_count: int, max_size: int) -> DataFrame:
    """Return each sorted `itemset` of 2 to `max_size` items found in at least `min_count` baskets, with its `count`.

    Uses Apriori (Agrawal and Srikant, 1994): each pass extends only the frequent itemsets by one item. Starting from
    the rarest item keeps the number of candidates small. MLlib's FP-growth cannot limit itemset size, so one
    popular formula of 30 ingredients would make it enumerate a billion subsets.
    """
    if max_size < 2:
        raise ValueError("max_size must be at least 2")
    item_cols = ["item_1"]
    sorted_baskets = sort_items_by_frequency(baskets.select("id", "items"), min_count)
    distinct_baskets = sorted_baskets.groupBy("items").agg(F.count("*").alias("copies"))
    candidates = explode_and_repartition_items(distinct_baskets, "item_1")
    levels = []
    for size in range(2, max_size + 1):
        item_cols = [*item_cols, f"item_{size}"]
        candidates = explode_items(candidates, item_cols[-1])
        counts = candidates.groupBy(*item_cols).agg(F.sum("copies").alias("count"))
        frequent = checkpoint_and_measure(counts.where(F.col("count") >= min_count))
        levels.append(
            frequent.frame.select(
                F.sort_array(F.array(*item_cols)).alias("itemset"), "count"
            )
        )
        if size == max_size or not frequent.row_count:
            break
        candidates = lookup_join(candidates, frequent, item_cols, "semi")
    return reduce(DataFrame.union, levels)

"""Exact Jaccard similarity between sets, without comparing all pairs.

Identical sets are deduplicated before comparison. With each set's items sorted by ascending frequency, two similar
sets must share two items in their prefixes (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).
Each such pair of rare items is a signature, and only sets with a common signature are compared. Items are
compared by their 64-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.predicates import fingerprint
from reviewloom.operators.components import connected_components
from reviewloom.operators.itemsets import sort_items_by_frequency
from reviewloom.operators.joins import lookup_join, checkpoint_and_measure, salted_join
from reviewloom.operators.layout import prevent_filter_pushdown
from reviewloom.scratch import checkpoint

# A signature shared by more sets than this is a skewed join key: its comparisons are salted across tasks, or pruned.
LARGE_BUCKET_SIZE = 200

# The number of item pairs is quadratic in set size, so sets larger than this use single-item signatures instead.
LONG_SIZE = 128


def similar_pairs(
    sets: DataFrame, threshold: float, large_bucket_size: int = LARGE_BUCKET_SIZE
) -> DataFrame:
    """Find all pairs of rows whose `items` have a Jaccard similarity of at least `threshold`.

    `sets` must have a unique `id` and a non-empty array of distinct `items`. Returns `id_a`, `id_b`,
    `shared_count` and `similarity`, with `id_a < id_b`.
    """
    join = _SetSimilarityJoin(
        sets.withColumn("scope", F.lit(0)), threshold, large_bucket_size
    )
    exact_matches = join.distinct.frame.where(F.col("copies") > 1).selectExpr(
        "id AS set_a", "id AS set_b", "size(items) AS shared_count", "1D AS similarity"
    )
    edges = join.verify(join.candidates(join.signatures, join.signatures)).unionByName(
        exact_matches
    )
    edges_with_a = salted_join(
        join.members.selectExpr("set_id AS set_a", "id AS a"),
        edges,
        ["set_a"],
        "inner",
        large_bucket_size,
    )
    pairs = salted_join(
        join.members.selectExpr("set_id AS set_b", "id AS b"),
        edges_with_a,
        ["set_b"],
        "inner",
        large_bucket_size,
    )
    return pairs.where(
        (F.col("set_a") != F.col("set_b")) | (F.col("a") < F.col("b"))
    ).select(
        F.least("a", "b").alias("id_a"),
        F.greatest("a", "b").alias("id_b"),
        "shared_count",
        "similarity",
    )


def similarity_clusters(
    sets: DataFrame, threshold: float, large_bucket_size: int = LARGE_BUCKET_SIZE
) -> DataFrame:
    """Map each `node` to its `component`, the minimum id in its connected component of the similarity graph.

    `sets` has `id`, `items` and a `scope` within which sets are compared; an id may appear in several scopes.
    No row is returned for the minimum id of a component.

    Clustering needs only enough edges to preserve connectivity. Exact duplicates link to one representative, and
    near-duplicates in a large signature bucket are not compared once they are known to be connected.
    """
    join = _SetSimilarityJoin(sets, threshold, large_bucket_size)
    if join.has_crowds():
        edges = join.spanning_links()
    else:
        edges = join.verify(join.candidates(join.signatures, join.signatures))
    representatives = join.distinct.select("id AS set_id", "leader")
    duplicate_edges = lookup_join(join.members, representatives, ["set_id"]).select(
        "id", "leader"
    )
    for side in "ab":
        edges = lookup_join(
            edges,
            representatives.select(f"set_id AS set_{side}", f"leader AS {side}"),
            [f"set_{side}"],
        )
    return connected_components(duplicate_edges.union(edges.select("a", "b")))


class _SetSimilarityJoin:
    """A set similarity self-join: deduplicates sets, builds signatures, then generates and verifies candidates."""

    def __init__(
        self, sets: DataFrame, threshold: float, large_bucket_size: int
    ) -> None:
        if not 0.5 < threshold <= 1:
            raise ValueError("The threshold must be above 0.5 and at most 1")
        self.threshold = Fraction(threshold).limit_denominator(1000)
        self.crowd_size = large_bucket_size
        hashed = sets.withColumn(
            "items", F.sort_array(F.transform("items", lambda item: F.xxhash64(item)))
        )
        keyed = checkpoint(hashed.withColumn("set_id", fingerprint("scope", "items")))
        self.members = keyed.select("id", "set_id")
        distinct_sets = keyed.groupBy(
            F.col("set_id").alias("id"), "scope", "items"
        ).agg(F.min("id").alias("leader"), F.count("*").alias("copies"))
        self.distinct = checkpoint_and_measure(sort_items_by_frequency(distinct_sets))
        self.signatures = self._signatures()

    def _signatures(self) -> DataFrame:
        """Generate each set's signatures, with the nearest preceding item outside the signature as `before`.

        Signatures flagged `leading` are sufficient when the other set is at least as large.
        """
        size = F.col("size")
        first = F.col("first")
        last = F.col("last")

        def max_missing_items(min_overlap: Fraction) -> Column:
            """Return how many of a set's items another set may lack while still meeting `min_overlap`."""
            return size - F.ceil(
                size * min_overlap.numerator / min_overlap.denominator
            ).cast("int")

        # `first` and `last` are the indices of a signature's items. `first` is -1 for a single-item signature.
        is_long = size > LONG_SIZE
        can_match_short_sets = self._reaches(F.lit(LONG_SIZE), size)
        first_indices = F.sequence(
            F.lit(-1), F.when(can_match_short_sets, last - 1).otherwise(-1)
        )
        is_single_item = first == -1
        skipped_count = last - F.when(is_single_item, 0).otherwise(1)
        return (
            self.distinct.frame.select(
                "id", "scope", "items", F.size("items").alias("size")
            )
            .withColumn(
                "last",
                F.explode(
                    F.sequence(
                        F.lit(0),
                        F.least(max_missing_items(self.threshold) + 1, size - 1),
                    )
                ),
            )
            .withColumn("first", F.explode(first_indices))
            .where(
                (is_long | ~is_single_item)
                & (skipped_count <= max_missing_items(self.threshold))
            )
            .select(
                "id",
                size,
                F.xxhash64("scope", F.get("items", first), F.get("items", last)).alias(
                    "signature"
                ),
                F.get(
                    "items", F.when(first < last - 1, last - 1).otherwise(first - 1)
                ).alias("before"),
                (
                    (is_single_item == is_long)
                    & (skipped_count <= max_missing_items(2 / (1 + 1 / self.threshold)))
                ).alias("leading"),
            )
        )

    def candidates(self, smaller: DataFrame, larger: DataFrame) -> DataFrame:
        """Join two signature tables to find pairs of sets that share a signature and pass the size filter."""
        smaller = smaller.where("leading").selectExpr(
            "signature", "id AS set_a", "size AS size_a", "before AS also"
        )
        larger = larger.selectExpr(
            "signature", "id AS set_b", "size AS size_b", "before"
        )
        return (
            salted_join(larger, smaller, ["signature"], "inner", self.crowd_size)
            # Sets that also share the preceding item already match on an earlier signature.
            .where("NOT coalesce(before = also, false)")
            .where("size_a < size_b OR size_a = size_b AND set_a < set_b")
            .where(self._reaches(F.col("size_a"), F.col("size_b")))
            .select("set_a", "set_b")
        )

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Return the distinct candidate pairs that meet the threshold, with their `shared_count` and `similarity`."""
        pairs = candidates.distinct()
        if not self.distinct.fits_broadcast:
            pairs = checkpoint(pairs)
        for side in "ab":
            sets = self.distinct.select(
                f"id AS set_{side}", f"scope AS scope_{side}", f"items AS items_{side}"
            )
            pairs = lookup_join(pairs, sets, [f"set_{side}"])
        sizes = pairs.where("scope_a = scope_b").select(
            "set_a",
            "set_b",
            F.size(F.array_intersect("items_a", "items_b")).alias("shared_count"),
            (F.size("items_a") + F.size("items_b")).alias("total"),
        )
        intersection_size = F.col("shared_count")
        union_size = F.col("total") - intersection_size
        matches = prevent_filter_pushdown(sizes).where(
            self._reaches(intersection_size, union_size)
        )
        return matches.select(
            "set_a",
            "set_b",
            intersection_size,
            (intersection_size / union_size).alias("similarity"),
        )

    def has_crowds(self) -> bool:
        """Return whether any signature bucket is large enough to count as skewed."""
        return (
            not self.signatures.groupBy("signature")
            .count()
            .where(F.col("count") > self.crowd_size)
            .isEmpty()
        )

    def spanning_links(self) -> DataFrame:
        """Return edges that produce the same connected components as the full set of similar pairs.

        Each set is first compared with one pivot per signature, which connects most near-duplicates in linear time.
        Remaining candidate pairs within a signature's largest cluster are already connected, so they are never
        generated.
        """
        pivots = self.signatures.groupBy("signature").agg(F.min("id").alias("set_a"))
        pivot_pairs = lookup_join(self.signatures, pivots, ["signature"]).selectExpr(
            "set_a", "id AS set_b"
        )
        initial_clusters = connected_components(
            self.verify(pivot_pairs).select("set_a", "set_b")
        ).toDF("id", "cluster")

        clustered = lookup_join(self.signatures, initial_clusters, ["id"], "left")
        clustered = clustered.withColumn("cluster", F.coalesce("cluster", "id"))
        cluster_sizes = clustered.groupBy("signature", "cluster").count()
        largest_clusters = cluster_sizes.groupBy("signature").agg(
            F.max_by("cluster", "count").alias("largest")
        )
        clustered = checkpoint(lookup_join(clustered, largest_clusters, ["signature"]))
        in_largest_cluster = F.col("cluster") == F.col("largest")
        inside = clustered.where(in_largest_cluster)
        outside = clustered.where(~in_largest_cluster)
        remaining_edges = self.verify(
            self.candidates(outside, clustered).union(self.candidates(inside, outside))
        )
        return remaining_edges.select("set_a", "set_b").union(initial_clusters)

    def _reaches(self, numerator: Column, denominator: Column) -> Column:
        return (
            numerator * self.threshold.denominator
            >= denominator * self.threshold.numerator
        )

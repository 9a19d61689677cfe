"""Exact item co-occurrence counts that avoid enumerating all pairs in large baskets.

All pairs are enumerated only in small baskets, where each item has a bounded number of partners.
Items that belong to exactly the same large baskets form an equivalence class, so only the top few
of each class, in the caller's ordering, are used as partners there. Every returned pair has its
exact count over all baskets, and every pruned pair is provably outranked by enough other pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.operators.frames import union_all
from grandstand.operators.ranking import top_k
from grandstand.scratch import materialize

MAX_SMALL_BASKET_SIZE = 256


class Baskets:
    """The (`basket`, `item`) memberships of a dataset. Duplicate input rows are ignored."""

    def __init__(
        self, df: DataFrame, max_small_basket_size: int = MAX_SMALL_BASKET_SIZE
    ) -> None:
        self._small_basket = max_small_basket_size
        self._contents = materialize(df.select("basket", "item").distinct())
        self.items = materialize(
            self._contents.groupBy("item").agg(F.count("*").alias("baskets"))
        )

    def shared_baskets(self, prefer: Sequence[str], keep: int) -> DataFrame:
        """Return pairs with `item` < `partner` and their exact co-occurrence count, `shared`.

        A co-occurring pair is pruned only if each of its items has `keep` substitutes: items that
        sort earlier by `prefer` (columns of `items`), share at least as many baskets with the
        other item, and are either paired with that item or are that item itself.
        """
        large_baskets = materialize(
            _find_large_baskets(self._contents, self._small_basket)
        )
        if large_baskets.isEmpty():
            return _count_small_basket_pairs(self._contents)
        large_memberships = materialize(
            self._contents.join(large_baskets, "basket", "left_semi")
        )
        small_pairs = _count_small_basket_pairs(
            self._contents.join(large_baskets, "basket", "left_anti")
        )
        candidates = self._pairs_with_stand_ins(
            large_memberships, prefer, keep
        ).withColumn("shared", F.lit(0))
        pairs = materialize(_sum_pair_counts(small_pairs.union(candidates)))
        return _sum_pair_counts(
            pairs.union(_find_shared_baskets(pairs, large_memberships))
        )

    def with_jaccard(self, pairs: DataFrame) -> DataFrame:
        """Add the Jaccard similarity: shared baskets divided by baskets containing either item."""
        partners = self.items.toDF("partner", "partner_baskets")
        union_size = F.col("baskets") + F.col("partner_baskets") - F.col("shared")
        with_counts = pairs.join(self.items, "item").join(partners, "partner")
        return with_counts.select(
            *pairs.columns, (F.col("shared") / union_size).alias("jaccard")
        )

    def _pairs_with_stand_ins(
        self, memberships: DataFrame, prefer: Sequence[str], keep: int
    ) -> DataFrame:
        """Pair each item in a large basket with the basket's top items per equivalence class.

        Each iteration processes and removes the baskets within the partner limit. This merges
        equivalence classes in the remaining baskets, so even the largest ends up with few partners.
        """
        candidates, max_partners = [], self._small_basket
        while not memberships.isEmpty():
            item_classes = memberships.groupBy("item").agg(
                _fingerprint("basket").alias("kind")
            )
            top_items = top_k(
                item_classes.join(self.items, "item"), ["kind"], prefer, keep, "place"
            )
            partners = materialize(memberships.join(top_items, "item", "left_semi"))
            oversized = materialize(_find_large_baskets(partners, max_partners))
            within_limit = materialize(partners.join(oversized, "basket", "left_anti"))
            candidates.append(
                memberships.join(within_limit.toDF("basket", "partner"), "basket")
            )
            memberships = materialize(
                memberships.join(oversized, "basket", "left_semi")
            )
            max_partners = max_partners * 2
        return (
            union_all(candidates)
            .filter(F.col("item") != F.col("partner"))
            .select(F.least("item", "partner"), F.greatest("item", "partner"))
        )


def _fingerprint(column: str) -> Column:
    """Fingerprint a set without collecting it, using two independent sums of 64-bit hashes."""
    hashes = (
        F.xxhash64(F.lit(seed), column).cast("decimal(38,0)") for seed in range(2)
    )
    return F.array(*map(F.sum, hashes))


def _find_large_baskets(memberships: DataFrame, threshold: int) -> DataFrame:
    return (
        memberships.groupBy("basket")
        .count()
        .filter(F.col("count") > threshold)
        .select("basket")
    )


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item", "partner").agg(F.sum("shared").alias("shared"))


def _count_small_basket_pairs(memberships: DataFrame) -> DataFrame:
    baskets = memberships.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    later_items = F.slice("items", F.col("position") + 2, F.array_size("items"))
    return _sum_pair_counts(
        baskets.select("items", F.posexplode("items").alias("position", "item")).select(
            "item", F.explode(later_items).alias("partner"), F.lit(1).alias("shared")
        )
    )


def _find_shared_baskets(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return one row per pair and shared basket, joining on the less frequent item first."""
    counts = materialize(memberships.groupBy("item").count())
    item_is_rarer = F.col("count") <= F.col("partner_count")
    probes = (
        pairs.join(counts, "item")
        .join(counts.toDF("partner", "partner_count"), "partner")
        .select(
            "item",
            "partner",
            F.when(item_is_rarer, F.col("item"))
            .otherwise(F.col("partner"))
            .alias("rare"),
            F.when(item_is_rarer, F.col("partner"))
            .otherwise(F.col("item"))
            .alias("common"),
        )
    )
    return (
        probes.join(memberships.toDF("basket", "rare"), "rare")
        .join(memberships.toDF("basket", "common"), ["basket", "common"], "left_semi")
        .select("item", "partner", F.lit(1).alias("shared"))
    )

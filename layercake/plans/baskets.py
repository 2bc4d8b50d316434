"""What customers buy together: product pairs in one order, and recommendations learned from them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layercake.sources.warehouse import cut_lineage


def distinct_baskets(sales: DataFrame) -> DataFrame:
    """Each different set of products bought in one order (``basket``, sorted) and the number of such orders.

    Most orders hold one of few sets, so pairs are later built once per set and not once per order.
    """
    of_orders = sales.where("order_number IS NOT NULL AND product_key IS NOT NULL").groupBy("order_number").agg(
        F.array_sort(F.collect_set("product_key")).alias("basket"))
    return of_orders.groupBy("basket").agg(F.count("*").alias("orders"))


def product_affinity(sales: DataFrame) -> DataFrame:
    """Product pairs that share an order, with how often, how surely one brings the other, and the lift over chance."""
    counted = counted_pairs(distinct_baskets(sales))
    together = F.col("orders_together").cast("double")
    return counted.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (together / F.col("orders_a")).alias("confidence_a_to_b"), (together / F.col("orders_b")).alias("confidence_b_to_a"),
        (together * F.col("total") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def counted_pairs(baskets: DataFrame) -> DataFrame:
    """Product pairs with the orders that hold both, those that hold each, and all orders (``total``)."""
    rest = F.slice("basket", F.col("place") + 2, F.size("basket"))
    pairs = baskets.select("basket", "orders", F.posexplode("basket").alias("place", "product_a")) \
        .select("product_a", F.explode(rest).alias("product_b"), "orders") \
        .groupBy("product_a", "product_b").agg(F.sum("orders").alias("orders_together"))
    single = baskets.select(F.explode("basket").alias("product"), "orders").groupBy("product").agg(
        F.sum("orders").alias("n"))
    total = baskets.agg(F.sum("orders").alias("total"))
    return pairs.join(single.toDF("product_a", "orders_a"), "product_a").join(
        single.toDF("product_b", "orders_b"), "product_b").crossJoin(F.broadcast(total))  # one row


def recommend_products(sales: DataFrame, products: DataFrame, n: int = 10, neighbours: int = 50) -> DataFrame:
    """The ``n`` best products for each customer among those not bought yet.

    A product scores by its similarity (cosine over orders) to what the
    customer bought, each product bringing its ``neighbours`` most similar
    ones. Customers with too few of these are filled up with the products that
    most customers buy, at scores below all others: of a customer who bought b products,
    at least n of the b + n most popular are new. So the work grows with the
    purchases, not with customers times products.

    The neighbours of all products, at most ``neighbours`` small rows for each, are sent to all tasks. A task
    adds up the similarities of one customer after another, so these sums, by far the most rows, are never shuffled.
    """
    sold = sales.where("product_key IS NOT NULL")
    # Numbered in the order of their keys, so that numbers compare as keys do.
    numbers = cut_lineage(sold.select("product_key").distinct().select(
        "product_key", (F.row_number().over(Window.orderBy("product_key")) - 1).alias("item")))
    lines = sold.join(F.broadcast(numbers), "product_key").select("order_number", "customer_id", "item")
    bought = cut_lineage(lines.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.collect_set("item").alias("items")))

    buyers = bought.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("buyers"))
    known = numbers.join(products.select("product_key").distinct(), "product_key").join(buyers, "item")
    popular = known.orderBy(F.desc("buyers"), "product_key").select("item", "product_key").toArrow()
    if not popular.num_rows:
        return sales.sparkSession.createDataFrame([], _recommended(sales))

    baskets = cut_lineage(distinct_baskets(lines.select("order_number", F.col("item").alias("product_key"))))
    together = F.col("orders_together") / F.sqrt(F.col("orders_a").cast("double") * F.col("orders_b"))
    both = counted_pairs(baskets).select(F.explode(F.array(
        F.struct(F.col("product_a").alias("item"), F.col("product_b").alias("other"), together.alias("similarity")),
        F.struct(F.col("product_b").alias("item"), F.col("product_a").alias("other"), together.alias("similarity")))).alias("p")) \
        .select("p.*")
    closest = Window.partitionBy("item").orderBy(F.desc("similarity"), "other")
    near = both.withColumn("k", F.row_number().over(closest)).where(F.col("k") <= neighbours).select(
        "item", "other", "similarity").toArrow()
    sent = sales.sparkSession.sparkContext.broadcast(Neighbours(popular, near))

    def recommend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from sent.value.best_new(batch["customer_id"], batch["items"], n)

    # The purchases are small, but the work on them isn't.
    tasks = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return bought.repartition(tasks).mapInArrow(recommend, _recommended(sales))


def _recommended(sales: DataFrame) -> str:
    return f"customer_id {dict(sales.dtypes)['customer_id']}, rank int, product_key string, score double"


class Neighbours:
    """The most similar products of each product, by their places among all products that can be recommended.

    ``popular`` has ``item`` and ``product_key`` of these, most popular first; ``near`` has ``item``, ``other`` and ``similarity``.
    """

    def __init__(self, popular: pa.Table, near: pa.Table):
        items, item, other = (c.to_numpy() for c in (popular["item"], near["item"], near["other"]))
        size = 1 + max(int(x.max(initial=0)) for x in (items, item, other))
        self.keys = popular["product_key"].combine_chunks()
        self.place = np.full(size, -1)
        self.place[items] = np.arange(len(items))
        order = np.argsort(item, kind="stable")
        order = order[self.place[other[order]] >= 0]
        self.other = self.place[other[order]].astype(np.int32)
        self.similarity = near["similarity"].to_numpy()[order]
        self.starts = np.searchsorted(item[order], np.arange(size + 1))

    def best_new(self, customers: pa.Array, bought: pa.ListArray, n: int, size: int = 20_000) -> Iterator[pa.RecordBatch]:
        """The best ``n`` products of each customer, for customers with about ``size`` purchases at a time."""
        ends = np.cumsum(pc.list_value_length(bought).to_numpy())
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            owner, place, score = self._best(bought.slice(at, to - at), n)
            rank = np.arange(len(owner)) - np.searchsorted(owner, owner) + 1
            yield pa.RecordBatch.from_arrays(
                [customers.slice(at, to - at).take(pa.array(owner)), pa.array(rank, pa.int32()), self.keys.take(pa.array(place)),
                 pa.array(score)], names=["customer_id", "rank", "product_key", "score"])
            at = to

    def _best(self, bought: pa.ListArray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths, total = pc.list_value_length(bought).to_numpy(), len(self.keys)
        items, owner = np.minimum(bought.flatten().to_numpy(), len(self.place) - 1), np.repeat(np.arange(len(lengths)), lengths)
        own = owner * total + self.place[items]
        own = np.sort(own[self.place[items] >= 0])
        first, counts = self.starts[items], np.diff(self.starts)[items]
        entry = _runs(first, counts)
        # The most popular products, of which at least n are new to the customer.
        filled = np.minimum(lengths + n, total)
        key = np.r_[np.repeat(owner, counts) * total + self.other[entry],
                    np.repeat(np.arange(len(lengths)) * total, filled) + _runs(np.zeros_like(filled), filled)]
        similarity = np.r_[self.similarity[entry], np.zeros(filled.sum())]
        order = np.argsort(key, kind="stable")
        key = key[order]
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        key, sums = key[starts], np.add.reduceat(similarity[order], starts)
        if len(own):
            new = own[np.minimum(np.searchsorted(own, key), len(own) - 1)] != key
            key, sums = key[new], sums[new]
        owner, place = np.divmod(key, total)
        # At most 1e-6, to order products without any similarity.
        score = sums + 1e-6 / (place + 1)
        bounds, best = np.searchsorted(owner, np.arange(len(lengths) + 1)), []
        for a, b in zip(bounds[:-1], bounds[1:]):
            top = np.argpartition(-score[a:b], n - 1)[:n] if b - a > n else np.arange(b - a)
            best.append(a + top[np.argsort(-score[a:b][top], kind="stable")])
        chosen = np.concatenate(best)
        return owner[chosen], place[chosen], score[chosen]


def _runs(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``first``, ``first`` + 1 and so on, ``counts`` numbers for each."""
    return np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())

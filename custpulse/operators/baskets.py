"""Market-basket analysis: co-purchased pairs, rules, itemsets, product clusters.

A basket is the set of normalised products on an invoice's lines with
positive quantity.  Mining uses Spark ML's parallel FP-growth, which splits
transactions into item-conditional groups instead of enumerating every pair
inside every basket, so one very large invoice does not produce a quadratic
burst of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custpulse.config import checkpoint_root
from custpulse.functions.purchase import product_key


# Two blocks of this size make at most a quarter of a million pairs.
BLOCK_PRODUCTS = 500
# A task's table of pair counts takes 4 bytes a pair; pairs counted in portions take 8.
TABLE_PAIRS = 1 << 25
PORTION_PAIRS = 1 << 22
GATHERED_LINES = 1_000_000


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct products of each invoice among every ``GATHERED_LINES`` lines or so."""
    def gather() -> Iterator[pa.RecordBatch]:
        sets = pa.Table.from_batches(held).group_by("invoice_number").aggregate([("product", "distinct")])
        yield from sets.select(["invoice_number", "product_distinct"]).rename_columns(["invoice_number", "items"]).to_batches()

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= GATHERED_LINES:
            yield from gather()
            held, size = [], 0
    if size:
        yield from gather()


def baskets(purchases: DataFrame) -> DataFrame:
    """One row per non-empty basket: invoice_number and its distinct products, sorted.

    Tasks gather the products of their own lines by invoice, so that sets are
    shuffled and not lines.  Repeats are dropped there, so a huge invoice
    brings the catalogue once for each million of its lines at most.
    """
    lines = (purchases.where(F.col("invoice_number").isNotNull() & F.col("stock_code").isNotNull() & (F.col("quantity") > 0))
             .select(F.col("invoice_number").cast("string").alias("invoice_number"), product_key().alias("product")))
    return (lines.mapInArrow(_gathered, "invoice_number string, items array<string>").groupBy("invoice_number")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))


def pair_min_support(n_baskets: int) -> int:
    """Minimum common baskets for a frequent pair: max(5, ceil(0.001 N))."""
    return max(5, math.ceil(0.001 * n_baskets))


def _min_support_fraction(min_count: int, n_baskets: int) -> float:
    # FP-growth keeps itemsets with count >= ceil(minSupport * N); aiming half
    # a basket below the wanted count makes that ceiling exactly min_count.
    return max(min_count - 0.5, 0.0) / max(n_baskets, 1)


def _frequent_sets(basket_items_df: DataFrame, min_count: int, n_baskets: int) -> DataFrame:
    """Itemsets (items, freq) contained in at least min_count baskets (FP-growth)."""
    model = FPGrowth(itemsCol="items",
                     minSupport=_min_support_fraction(min_count, n_baskets)).fit(basket_items_df)
    return model.freqItemsets


def _pair_inputs(purchases: DataFrame):
    """Baskets, the counts of frequent products, N and m.

    A-priori pruning: a pair can only reach m common baskets if both of its
    products are in at least m baskets, so only those products are paired.
    The baskets are checkpointed because they feed N, the product counts and
    the pairing; the checkpoint also leaves no cached blocks behind once the
    result has been used.  The counted products are numbered from 0 in their
    order (``_id``).  They are few however many baskets there are: at most a
    thousand times the products of a mean basket.
    """
    checkpoint_root(purchases.sparkSession)
    sets = baskets(purchases).checkpoint()
    n = sets.count()
    m = pair_min_support(n)
    counts = (sets.select(F.explode("items").alias("product"))
              .groupBy("product").agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") >= m)
              .withColumn("_id", F.row_number().over(Window.orderBy("product")) - 1).checkpoint())
    return sets, counts, n, m


def basket_blocks(items: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """The products of each basket that are to be paired with each other: one row (invoice_number, left, right).

    A basket of up to ``block_products`` products is one row with all of them in ``left``.
    A larger one is cut into blocks: each has such a row, and so have every two blocks,
    where every product of ``left`` meets every one of ``right``.
    """
    large = (items.groupBy("invoice_number").agg(F.ceil(F.count(F.lit(1)) / block_products).cast("int").alias("_blocks"))
             .where(F.col("_blocks") > 1))
    placed = (items.join(large, "invoice_number", "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
              .withColumn("_own", F.pmod(F.xxhash64("product"), F.col("_blocks")).cast("int"))
              .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
              .select("invoice_number", "product", "_own", F.least("_own", "_other").alias("_x"),
                      F.greatest("_own", "_other").alias("_y")))
    first = F.col("_own") == F.col("_x")
    # Dealt by all three, so the blocks of a huge basket go to many tasks.
    return (placed.repartition("invoice_number", "_x", "_y").groupBy("invoice_number", "_x", "_y")
            .agg(F.collect_list(F.when(first, F.col("product"))).alias("left"),
                 F.collect_list(F.when(~first, F.col("product"))).alias("right"))
            .where((F.col("_x") == F.col("_y")) | (F.size("right") > 0))
            .select("invoice_number", "left", "right"))


def basket_pairs(items: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Every two products of each basket (product_a < product_b), block by block."""
    behind = F.slice("left", F.col("_at") + 2, F.size("left"))
    return (basket_blocks(items, block_products).select("*", F.posexplode("left").alias("_at", "_a"))
            .select("invoice_number", "_a", F.explode(F.when(F.size("right") == 0, behind).otherwise(F.col("right"))).alias("_b"))
            .select("invoice_number", F.least("_a", "_b").alias("product_a"), F.greatest("_a", "_b").alias("product_b")))


def _count_pairs(products: int):
    """Count the pairs of a task's blocks: rows (first, others, n), with the counts of a product beside some later ones.

    A table of all pairs holds the counts while it is small enough; otherwise pairs are
    counted in portions.
    """
    def rows(pairs: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        firsts, starts = np.unique(pairs // products, return_index=True)
        starts = np.append(starts, len(pairs))
        for at in range(0, len(firsts), 200):
            cuts = starts[at:at + 201]
            own, offsets = slice(cuts[0], cuts[-1]), pa.array(cuts - cuts[0], pa.int32())
            yield pa.RecordBatch.from_arrays([
                pa.array(firsts[at:at + 200], pa.int32()),
                pa.ListArray.from_arrays(offsets, pa.array(pairs[own] % products, pa.int32())),
                pa.ListArray.from_arrays(offsets, pa.array(n[own], pa.int32()))], ["first", "others", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(products ** 2, np.int32) if products ** 2 <= TABLE_PAIRS else None
        held, size = [], 0
        for batch in batches:
            for pairs in _pairs(batch.column(0), batch.column(1), products):
                if table is not None:
                    np.add.at(table, pairs, np.int32(1))
                    continue
                held.append(pairs)
                size += len(pairs)
                if size >= PORTION_PAIRS:
                    yield from rows(*np.unique(np.concatenate(held), return_counts=True))
                    held, size = [], 0
        if table is not None:
            found = np.flatnonzero(table)
            yield from rows(found, table[found])
        elif held:
            yield from rows(*np.unique(np.concatenate(held), return_counts=True))

    return count


def _add_counts(products: int, m: int):
    """Add up the counts of each first product, whose rows follow each other, and keep those of at least m."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, total = None, np.zeros(products, np.int64)

        def close() -> pa.RecordBatch:
            others = np.flatnonzero(total >= m)
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(others), now), pa.int32()), pa.array(others, pa.int32()),
                                               pa.array(total[others], pa.int64())], ["_a", "_b", "invoices"])

        for batch in batches:
            for first, others, n in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if first != now and now is not None:
                    yield close()
                    total[:] = 0
                now = first
                total[others.values.to_numpy()] += n.values.to_numpy()
        if now is not None:
            yield close()

    return add


def _pairs(left: pa.ListArray, right: pa.ListArray, products: int) -> Iterator[np.ndarray]:
    """The pairs of some blocks, a part at a time."""
    size = left.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    alone = right.value_lengths().to_numpy(zero_copy_only=False) == 0
    values = left.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    block = np.repeat(np.arange(len(size)), size)
    values = values[np.lexsort((values, block))]
    behind = np.repeat(np.cumsum(size), size) - np.arange(len(values)) - 1
    # Each product with the next one of its block, then with the one after that, and so on.
    at, step = np.flatnonzero(alone[block]), 1
    while len(at := at[behind[at] >= step]):
        yield values[at] * products + values[at + step]
        step += 1
    for row in np.flatnonzero(~alone):
        a, b = np.array(left[row].as_py(), np.int64)[:, None], np.array(right[row].as_py(), np.int64)
        yield (np.minimum(a, b) * products + np.maximum(a, b)).ravel()


def numbered(lists: pa.ListArray, names: pa.Array) -> pa.ListArray:
    """Lists of the places that the values have in ``names``, without values that aren't there."""
    values = lists.flatten()
    places = pc.index_in(values, value_set=names.cast(values.type))
    ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
    known = np.append(0, np.cumsum(places.is_valid().to_numpy(zero_copy_only=False)))
    return pa.ListArray.from_arrays(pa.array(known[ends], pa.int32()), places.drop_null())


def _frequent_pairs(sets: DataFrame, counts: DataFrame, m: int) -> DataFrame:
    """Pairs of counted products sharing at least m baskets, product_a < product_b.

    Tasks count the pairs of their baskets by the products' numbers, and the
    counts of each first product are added up in one place.  Baskets stay where
    they are; only large ones are cut into blocks for many tasks.
    """
    names = pa.array([r["product"] for r in counts.select("product", "_id").orderBy("_id").collect()], pa.string())
    count = _count_pairs(len(names))

    def count_named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count(pa.RecordBatch.from_arrays([numbered(side, names) for side in batch.columns], ["left", "right"])
                     for batch in batches)

    large = F.size("items") > BLOCK_PRODUCTS
    blocks = sets.where(~large).select(F.col("items").alias("left"), F.array().cast("array<string>").alias("right"))
    if not sets.where(large).isEmpty():
        # Other products are dropped first: a side that lost them all later would look like a block by itself.
        items = (sets.where(large).select("invoice_number", F.explode("items").alias("product"))
                 .join(counts.select("product"), "product"))
        blocks = blocks.unionByName(basket_blocks(items, BLOCK_PRODUCTS).select("left", "right"))
    frequent = (blocks.mapInArrow(count_named, "first int, others array<int>, n array<int>")
                .repartition("first").sortWithinPartitions("first")
                .mapInArrow(_add_counts(len(names), m), "_a int, _b int, invoices bigint"))
    a = counts.select(F.col("_id").alias("_a"), F.col("product").alias("product_a"))
    b = counts.select(F.col("_id").alias("_b"), F.col("product").alias("product_b"))
    return frequent.join(a, "_a").join(b, "_b").select("product_a", "product_b", "invoices")


def stock_code_pairs(purchases: DataFrame) -> DataFrame:
    """Unordered product pairs in at least m common baskets (product_a < product_b)."""
    sets, counts, _, m = _pair_inputs(purchases)
    return _frequent_pairs(sets, counts, m)


def association_rules(purchases: DataFrame, min_confidence: float = 0.1) -> DataFrame:
    """Single-product rules A -> B from pairs in at least m common baskets.

    support = both / N, confidence = both / baskets with A,
    lift = confidence / (baskets with B / N).  Both directions of a pair are
    considered; rules below min_confidence are dropped.
    """
    sets, counts, n, m = _pair_inputs(purchases)
    pairs = _frequent_pairs(sets, counts, m)
    ordered = (pairs.select(F.col("product_a").alias("antecedent"),
                            F.col("product_b").alias("consequent"), F.col("invoices").alias("both"))
               .unionByName(pairs.select(F.col("product_b").alias("antecedent"),
                                         F.col("product_a").alias("consequent"),
                                         F.col("invoices").alias("both"))))
    ca = counts.select(F.col("product").alias("antecedent"), F.col("cnt").alias("cnt_a"))
    cb = counts.select(F.col("product").alias("consequent"), F.col("cnt").alias("cnt_b"))
    total = F.lit(float(max(n, 1)))
    confidence = F.col("both").cast("double") / F.col("cnt_a").cast("double")
    rules = (ordered.join(ca, "antecedent").join(cb, "consequent")
             .select("antecedent", "consequent", "both",
                     (F.col("both").cast("double") / total).alias("support"),
                     confidence.alias("confidence"),
                     (confidence / (F.col("cnt_b").cast("double") / total)).alias("lift")))
    return rules.where(F.col("confidence") >= min_confidence)


def frequent_itemsets(purchases: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Every product set contained in at least min_support x N baskets (FP-growth).

    Parallel FP-growth splits transactions into item-conditional groups rather
    than enumerating subsets of every basket.
    """
    checkpoint_root(purchases.sparkSession)
    b = baskets(purchases).select("items").checkpoint()
    n = b.count()
    if n == 0:
        return purchases.sparkSession.createDataFrame(
            [], "items array<string>, size int, invoices bigint")
    min_count = max(1, math.ceil(min_support * n))
    sets = _frequent_sets(b, min_count, n)
    return sets.select(F.array_sort("items").alias("items"),
                       F.size("items").cast("int").alias("size"),
                       F.col("freq").cast("bigint").alias("invoices"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Connected components of an undirected graph: (node, label = smallest node).

    Each round (1) gives every node the smallest label among itself and its
    neighbours and (2) jumps pointers, replacing a label by the label of that
    label, which at least halves the remaining distance; rounds repeat until no
    label changes.  Only one number per round (whether any label changed)
    reaches the driver.  Edges are checkpointed once and labels every round,
    so lineage stays short and a lost executor recomputes one round at most.
    """
    checkpoint_root(edges.sparkSession)
    und = (edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
           .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
           .where(F.col("a") != F.col("b")).distinct().checkpoint())
    labels = und.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("label"))
    labels = labels.checkpoint()
    changed = True
    while changed:
        spread = (und.join(labels.withColumnRenamed("node", "b"), "b")
                  .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("nb")))
        step = (labels.join(spread, "node", "left")
                .select("node", F.least("label", F.coalesce("nb", "label")).alias("label")))
        parent = step.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = (step.join(parent, "label", "left")
                  .select("node", F.least("label", F.coalesce("grand", "label")).alias("label"))
                  .checkpoint())
        changed = bool((jumped.join(labels.withColumnRenamed("label", "old"), "node")
                        .where(F.col("label") != F.col("old")).limit(1).count()))
        labels = jumped
    return labels


def product_co_purchase_components(purchases: DataFrame) -> DataFrame:
    """Products linked by frequent co-purchase, grouped into connected clusters."""
    checkpoint_root(purchases.sparkSession)
    pairs = stock_code_pairs(purchases).checkpoint()
    comps = connected_components(pairs, "product_a", "product_b")
    return comps.select(F.col("node").alias("product"), F.col("label").alias("component"))


# DuckDB statements of the frequent pairs and the rules built from them.
_BASKET_ITEMS_SQL = """
WITH b AS (SELECT DISTINCT invoice_number, upper(trim(stock_code, ' ')) AS product
           FROM user_purchase
           WHERE invoice_number IS NOT NULL AND stock_code IS NOT NULL AND quantity > 0),
n AS (SELECT COUNT(DISTINCT invoice_number) AS n FROM b),
m AS (SELECT GREATEST(5, CAST(ceil(0.001 * n) AS BIGINT)) AS m FROM n),
p AS (SELECT x.product AS product_a, y.product AS product_b, COUNT(*) AS invoices
      FROM b x JOIN b y ON x.invoice_number = y.invoice_number AND x.product < y.product
      GROUP BY 1, 2 HAVING COUNT(*) >= (SELECT m FROM m))
"""

STOCK_CODE_PAIRS_SQL = _BASKET_ITEMS_SQL + "SELECT * FROM p\n"

ASSOCIATION_RULES_SQL = _BASKET_ITEMS_SQL + """,
c AS (SELECT product, COUNT(*) AS cnt FROM b GROUP BY 1),
o AS (SELECT product_a AS antecedent, product_b AS consequent, invoices AS both FROM p
      UNION ALL SELECT product_b, product_a, invoices FROM p),
r AS (SELECT o.antecedent, o.consequent, o.both,
             CAST(o.both AS DOUBLE) / (SELECT n FROM n) AS support,
             CAST(o.both AS DOUBLE) / ca.cnt AS confidence,
             (CAST(o.both AS DOUBLE) / ca.cnt) / (CAST(cb.cnt AS DOUBLE) / (SELECT n FROM n)) AS lift
      FROM o JOIN c ca ON ca.product = o.antecedent JOIN c cb ON cb.product = o.consequent)
SELECT * FROM r WHERE confidence >= 0.1
"""

PRODUCT_CO_PURCHASE_COMPONENTS_SQL = """
WITH RECURSIVE b AS (SELECT DISTINCT invoice_number, upper(trim(stock_code, ' ')) AS product
           FROM user_purchase
           WHERE invoice_number IS NOT NULL AND stock_code IS NOT NULL AND quantity > 0),
n AS (SELECT COUNT(DISTINCT invoice_number) AS n FROM b),
m AS (SELECT GREATEST(5, CAST(ceil(0.001 * n) AS BIGINT)) AS m FROM n),
p AS (SELECT x.product AS product_a, y.product AS product_b
      FROM b x JOIN b y ON x.invoice_number = y.invoice_number AND x.product < y.product
      GROUP BY 1, 2 HAVING COUNT(*) >= (SELECT m FROM m)),
e AS (SELECT product_a AS a, product_b AS z FROM p UNION ALL SELECT product_b, product_a FROM p),
reach(node, label) AS (SELECT a, a FROM e
                       UNION SELECT e.z, r.label FROM reach r JOIN e ON e.a = r.node)
SELECT node AS product, MIN(label) AS component FROM reach GROUP BY node
"""

"""Net requirements: what to make or buy at every level of the bill of materials.

A product's need is known once all assemblies that contain it have been netted
against their stock. Products are therefore taken in waves, each after its last
assembly, so every wave is one join however many paths lead to a product.
Parts lists that lead back to themselves have no such order; their edges are
found first and set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.session import checkpoint_dir
from chainring.sources.tables import Tables

#: Orders in process, approved or backordered.
NOT_SHIPPED = (1, 2, 3)


def edges_on_cycles(edges: DataFrame) -> DataFrame:
    """The distinct edges (assembly, component) whose component leads down to the assembly again.

    What has nothing above or below it is on no cycle and goes first. Then each
    product learns the largest product above and below it. Edges between
    products that differ in these are on no cycle; where none is left that
    does, everything leads to the same product and back.
    """
    checkpoint_dir(edges.sparkSession)
    core = edges.select("assembly", "component").distinct().checkpoint()
    left = core.count()
    while left:
        core = core.join(core.select(F.col("component").alias("assembly")).distinct(), "assembly", "left_semi") \
            .join(core.select(F.col("assembly").alias("component")).distinct(), "component", "left_semi").checkpoint()
        before, left = left, core.count()
        if left == before:
            break
    while left:
        labels = core.select(F.explode(F.array("assembly", "component")).alias("product")).distinct() \
            .select("product", F.col("product").alias("above"), F.col("product").alias("below"))
        state = None
        while True:
            labels = labels.unionByName(
                core.join(labels, F.col("assembly") == F.col("product"))
                .select(F.col("component").alias("product"), "above", F.lit(None).alias("below"))).unionByName(
                core.join(labels, F.col("component") == F.col("product"))
                .select(F.col("assembly").alias("product"), F.lit(None).alias("above"), "below")) \
                .groupBy("product").agg(F.max("above").alias("above"), F.max("below").alias("below")).checkpoint()
            reached = labels.agg(F.sum(F.xxhash64("product", "above", "below").cast("decimal(38,0)"))).first()[0]
            if reached == state:
                break
            state = reached
        upper = labels.select(F.col("product").alias("assembly"), F.struct("above", "below").alias("a"))
        lower = labels.select(F.col("product").alias("component"), F.struct("above", "below").alias("c"))
        core = core.join(upper, "assembly").join(lower, "component").filter("a = c") \
            .select("assembly", "component").checkpoint()
        before, left = left, core.count()
        if left == before:
            break
    return core


def net(demand: DataFrame, edges: DataFrame, stock: DataFrame) -> DataFrame:
    """Needs after stock of every product with `demand` (product_id, demand_qty) and of all below it.

    `edges` (assembly, component, quantity) must be free of cycles; `stock` is
    (product_id, on_hand_qty). Each wave's result is written to the shared
    checkpoint folder.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.groupBy("assembly", "component").agg(F.sum("quantity").alias("quantity")).checkpoint()
    demand = demand.checkpoint()
    needs = demand.select("product_id", "demand_qty", F.lit(0.0).alias("from_above"))
    waiting = needs.select("product_id").unionByName(edges.select(F.col("assembly").alias("product_id"))) \
        .unionByName(edges.select(F.col("component").alias("product_id"))).distinct().checkpoint()
    waves = []
    while not waiting.isEmpty():
        ready = waiting.join(edges.select(F.col("component").alias("product_id")), "product_id", "left_anti")
        gross = F.coalesce("demand_qty", F.lit(0)) + F.col("from_above")
        # Products that neither are ordered nor lie below one that is have no needs, so they drop out here.
        wave = needs.join(ready, "product_id", "left_semi").groupBy("product_id") \
            .agg(F.sum("demand_qty").alias("demand_qty"), F.sum("from_above").alias("from_above")) \
            .join(stock, "product_id", "left").select(
                "product_id", F.coalesce("demand_qty", F.lit(0)).cast("long").alias("demand_qty"),
                gross.cast("double").alias("gross_qty"), F.coalesce("on_hand_qty", F.lit(0)).alias("on_hand_qty")) \
            .withColumn("net_qty", F.greatest(F.col("gross_qty") - F.col("on_hand_qty"), F.lit(0.0))).checkpoint()
        waves.append(wave)
        needs = needs.unionByName(wave.join(edges, F.col("product_id") == F.col("assembly")).select(
            F.col("component").alias("product_id"), F.lit(None).cast("long").alias("demand_qty"),
            (F.col("net_qty") * F.col("quantity")).alias("from_above")))
        following = waiting.join(ready, "product_id", "left_anti").checkpoint()
        edges = edges.join(following.select(F.col("product_id").alias("assembly")), "assembly", "left_semi").checkpoint()
        waiting = following
    out = waves[0] if waves else demand.select(
        "product_id", "demand_qty", F.lit(0.0).alias("gross_qty"), F.lit(0).cast("long").alias("on_hand_qty"),
        F.lit(0.0).alias("net_qty"))
    for wave in waves[1:]:
        out = out.unionByName(wave)
    return out


def _open_edges(tables: Tables) -> DataFrame:
    return tables.bill_of_materials.filter("end_date is null and product_assembly_id is not null") \
        .select("bom_id", F.col("product_assembly_id").alias("assembly"), F.col("component_id").alias("component"),
                F.col("per_assembly_qty").cast("double").alias("quantity"))


def cyclic_parts(spark: SparkSession, root: str) -> DataFrame:
    """The bill-of-materials rows in force that lead back to their own assembly."""
    edges = _open_edges(Tables(spark, root))
    return edges.join(edges_on_cycles(edges), ["assembly", "component"], "left_semi").select(
        "bom_id", F.col("assembly").alias("product_assembly_id"), F.col("component").alias("component_id"))


def net_requirements(spark: SparkSession, root: str) -> DataFrame:
    """What all open sales orders need at every level, after using the stock on hand.

    Rows that `cyclic_parts` reports carry no need.
    """
    t = Tables(spark, root)
    orders = t.sales_order_header.filter(F.col("status").isin(*NOT_SHIPPED)).select("sales_order_id")
    demand = t.sales_order_detail.select("sales_order_id", "product_id", "order_qty") \
        .join(orders, "sales_order_id", "left_semi") \
        .groupBy("product_id").agg(F.coalesce(F.sum("order_qty"), F.lit(0)).cast("long").alias("demand_qty"))
    stock = t.product_master.select("product_id", "name", F.aggregate(
        F.coalesce("inventory.quantity", F.array().cast("array<int>")), F.lit(0).cast("long"),
        lambda s, q: s + F.coalesce(q, F.lit(0))).alias("on_hand_qty"))
    edges = _open_edges(t)
    edges = edges.join(edges_on_cycles(edges), ["assembly", "component"], "left_anti")
    return net(demand, edges, stock.drop("name")) \
        .join(stock.select("product_id", F.col("name").alias("product_name")), "product_id", "left") \
        .select("product_id", "product_name", "demand_qty", "gross_qty", "on_hand_qty", "net_qty")

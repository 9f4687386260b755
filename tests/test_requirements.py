"""Net requirements against a plain walk through the bill of materials."""

from __future__ import annotations

import random

import pytest

from chainring.operators.requirements import cyclic_parts, edges_on_cycles, net, net_requirements


def below(edges: set[tuple[int, int]], start: int) -> set[int]:
    """Everything that `start` leads down to."""
    found: set[int] = set()
    todo = [start]
    while todo:
        here = todo.pop()
        for a, c in edges:
            if a == here and c not in found:
                found.add(c)
                todo.append(c)
    return found


def plain(demand: dict[int, int], edges: list[tuple[int, int, float]], stock: dict[int, int]) -> dict[int, tuple]:
    pairs = {(a, c) for a, c, _ in edges}

    def gross(product: int) -> float:
        return demand.get(product, 0) + sum(max(0, gross(a) - stock.get(a, 0)) * q for a, c, q in edges if c == product)

    asked = set(demand).union(*(below(pairs, p) for p in demand))
    return {p: (demand.get(p, 0), pytest.approx(gross(p)), stock.get(p, 0),
                pytest.approx(max(0, gross(p) - stock.get(p, 0)))) for p in asked}


@pytest.mark.parametrize("seed", [1, 2])
def test_needs_and_cycles_equal_a_plain_walk(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(30), rng.randrange(30), float(rng.randint(1, 4))) for _ in range(34)] + [(3, 3, 1.0)]
    edges += edges[:2]  # repeated edges add up
    pairs = {(a, c) for a, c, _ in edges}
    cyclic = {(a, c) for a, c in pairs if a in below(pairs, c) | {c}}
    frame = spark.createDataFrame(edges, "assembly long, component long, quantity double")
    assert {tuple(r) for r in edges_on_cycles(frame).select("assembly", "component").collect()} == cyclic
    kept = [e for e in edges if e[:2] not in cyclic]
    demand = {p: rng.randint(0, 9) for p in rng.sample(range(34), 6)}
    stock = {p: rng.randint(0, 12) for p in range(25)}
    found = net(spark.createDataFrame(list(demand.items()), "product_id long, demand_qty long"),
                spark.createDataFrame(kept, frame.schema), spark.createDataFrame(list(stock.items()),
                                                                                "product_id long, on_hand_qty long"))
    assert {r.product_id: tuple(r[1:]) for r in found.collect()} == plain(demand, kept, stock)


def test_nothing_ordered_and_no_parts(spark):
    edges = spark.createDataFrame([], "assembly long, component long, quantity double")
    demand = spark.createDataFrame([(1, 5)], "product_id long, demand_qty long")
    stock = spark.createDataFrame([(1, 2)], "product_id long, on_hand_qty long")
    assert [tuple(r) for r in net(demand, edges, stock).collect()] == [(1, 5, 5.0, 2, 3.0)]
    assert edges_on_cycles(edges).count() == net(demand.filter("false"), edges, stock).count() == 0


def test_requirements_of_the_open_orders(spark, sf0001):
    rows = {r.product_id: r for r in net_requirements(spark, sf0001).collect()}
    lines = spark.read.parquet(f"{sf0001}/sales_order_detail.parquet")
    orders = spark.read.parquet(f"{sf0001}/sales_order_header.parquet").filter("status in (1, 2, 3)")
    bom = spark.read.parquet(f"{sf0001}/bill_of_materials.parquet").filter("end_date is null and product_assembly_id > 0")
    edges = [(r.product_assembly_id, r.component_id, r.per_assembly_qty) for r in bom.collect()]
    pairs = {(a, c) for a, c, _ in edges}
    cyclic = {(a, c) for a, c in pairs if a in below(pairs, c) | {c}}
    assert {(r.product_assembly_id, r.component_id) for r in cyclic_parts(spark, sf0001).collect()} == cyclic != set()
    demand = {r.product_id: r.n for r in lines.join(orders, "sales_order_id", "left_semi").groupBy("product_id")
              .agg({"order_qty": "sum"}).toDF("product_id", "n").collect()}
    stock = {r.product_id: sum(x.quantity for x in r.inventory or [])
             for r in spark.read.parquet(f"{sf0001}/product_master.parquet").collect()}
    expected = plain(demand, [e for e in edges if e[:2] not in cyclic], stock)
    assert {p: (r.demand_qty, r.gross_qty, r.on_hand_qty, r.net_qty) for p, r in rows.items()} == expected

"""Connected components and patient linking."""

from __future__ import annotations

from cohortflow.operators.components import connected_components, link_patients


def test_long_chain_is_one_component(spark):
    links = spark.range(1000).selectExpr("id + 1 AS a", "id AS b").repartition(8)
    found = connected_components(links)
    assert {r.component for r in found.collect()} == {0}
    assert found.count() == 1001


def test_components_keep_loops_and_ignore_null_ends(spark):
    links = spark.createDataFrame([(5, 3), (3, 5), (7, 7), (9, 5), (None, 1), (2, 8), (8, 2)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {3: 3, 5: 3, 9: 3, 7: 7, 2: 2, 8: 2}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_patients_link_through_a_chain_of_numbers(spark):
    # patient i shares a hospital number with i+1 when i is even, a card when odd
    rows = [(f"p{i:04d}", i // 2, f"card{(i + 1) // 2}") for i in range(400)] + [("q", None, ""), ("r", None, None)]
    groups = {r.pid: (r.group_id, r.group_size) for r in link_patients(spark.createDataFrame(rows, "pid string, nhc int, cip string")).collect()}
    assert groups.pop("q") == ("q", 1) and groups.pop("r") == ("r", 1)
    assert set(groups.values()) == {("p0000", 400)}

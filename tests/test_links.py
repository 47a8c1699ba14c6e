"""Classes of linked rows."""

from __future__ import annotations

from palestra.functions.links import linked_classes


def test_long_chains_and_hubs_become_classes(spark):
    chain, hub = [(i, i + 1) for i in range(1, 60)], [(100, 101 + i) for i in range(200)]
    found = {r.id: r.class_id for r in linked_classes(spark.createDataFrame([*chain, *hub, (7, 7), (2, 1)], "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 61), 1), **dict.fromkeys(range(100, 301), 100)}

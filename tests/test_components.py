"""Identifier groups against a brute-force union-find (made-up members and identifiers)."""

import random

from ledgerwise.operators.components import min_label_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m, n in edges:
        a, b = find(("m", m)), find(("n", n))
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for m, _ in edges:
        groups.setdefault(find(("m", m)), set()).add(m)
    return {m: min(g) for g in groups.values() for m in g}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(f"c{rng.randrange(300):03d}", f"id{rng.randrange(200)}") for _ in range(400)]
    edges += [(f"c{i:03d}", "shared-office-ip") for i in range(0, 300, 7)]  # one hot identifier
    edges += [(f"c{i:03d}", f"chain{i}") for i in range(500, 700)]
    edges += [(f"c{i + 1:03d}", f"chain{i}") for i in range(500, 699)]  # a chain of 200
    df = spark.createDataFrame(edges, "member string, node string")
    got = {r["member"]: r["component"] for r in min_label_components(df).collect()}
    assert got == union_find(edges)

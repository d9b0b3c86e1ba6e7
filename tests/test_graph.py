"""Substitute chains and groups against brute-force graph searches."""

from __future__ import annotations

import random
from collections import deque

from ledgerlens.operators.graph import connected_components, thin_out
from ledgerlens.plans import substitutes

from builders import catalog


def _bfs_closure(edges):
    out = {}
    nodes = {a for a, _ in edges} | {b for _, b in edges}
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    for s in nodes:
        dist = {s: 0}
        queue = deque([s])
        while queue:
            u = queue.popleft()
            for v in adj.get(u, ()):
                if v not in dist:
                    dist[v] = dist[u] + 1
                    queue.append(v)
        for v, d in dist.items():
            if v != s:
                out[(s, v)] = d
    return out


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {a for a, _ in edges} | {b for _, b in edges}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), set()).add(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def _random_links(seed, n_nodes=40, n_edges=70):
    rng = random.Random(seed)
    links = []
    for _ in range(n_edges):
        a, b = rng.randrange(n_nodes), rng.randrange(n_nodes)
        links.append({"inv_mast_uid": a, "sub_inv_mast_uid": b, "sub_desc": "s",
                      "delete_flag": rng.choice(["N", "N", "N", "Y", None])})
    # a repeated link, a self-loop and a link without a target
    links += [dict(links[0]), {"inv_mast_uid": 3, "sub_inv_mast_uid": 3, "delete_flag": "N"},
              {"inv_mast_uid": 4, "sub_inv_mast_uid": None, "delete_flag": "N"}]
    return links


def _live_edges(links):
    return {(r["inv_mast_uid"], r["sub_inv_mast_uid"]) for r in links
            if r["delete_flag"] not in ("Y", None) and r["sub_inv_mast_uid"] is not None}


def test_chain_closure_matches_breadth_first_search(spark):
    for seed in (1, 2):
        links = _random_links(seed)
        got = {(r.inv_mast_uid, r.reachable_uid): r.hops
               for r in substitutes.substitute_chain_closure(catalog(spark, inv_sub=links)).collect()}
        assert got == _bfs_closure(_live_edges(links))


def test_groups_match_union_find(spark):
    links = _random_links(3, n_nodes=60, n_edges=50)
    got = {r.inv_mast_uid: (r.group_id, r.group_size)
           for r in substitutes.substitute_groups(catalog(spark, inv_sub=links)).collect()}
    assert got == _components(_live_edges(links))


def test_long_chain_is_walked_to_the_end(spark):
    links = [{"inv_mast_uid": i, "sub_inv_mast_uid": i + 1, "delete_flag": "N"} for i in range(12)]
    got = substitutes.substitute_chain_closure(catalog(spark, inv_sub=links))
    assert got.where("inv_mast_uid = 0 AND reachable_uid = 12").collect()[0].hops == 12
    groups = substitutes.substitute_groups(catalog(spark, inv_sub=links)).collect()
    assert {(r.group_id, r.group_size) for r in groups} == {(0, 13)}


def test_groups_of_a_long_shuffled_chain(spark):
    order = list(range(200))
    random.Random(7).shuffle(order)
    links = [{"inv_mast_uid": order[i], "sub_inv_mast_uid": order[i + 1], "delete_flag": "N"}
             for i in range(len(order) - 1)]
    links.append({"inv_mast_uid": 500, "sub_inv_mast_uid": 501, "delete_flag": "N"})
    got = {r.inv_mast_uid: (r.group_id, r.group_size)
           for r in substitutes.substitute_groups(catalog(spark, inv_sub=links)).collect()}
    assert got == _components(_live_edges(links))


def test_dense_groups_are_thinned_out_before_their_components_are_found(spark):
    # Ten nodes linked with each of two hundred others, a chain and a node linked with itself.
    edges = ([(first, other) for first in range(10) for other in range(10, 210)]
             + [(k + 1, k) for k in range(300, 320)] + [(400, 400)])
    table = spark.createDataFrame(edges, "src long, dst long")
    thin = [(row.low, row.node) for row in thin_out(table).collect()]
    assert len(thin) < 300
    expected = {node: lowest for node, (lowest, _) in _components(edges).items()}
    assert {node: lowest for node, (lowest, _) in _components(thin).items()} == expected
    assert {row.node: row.component for row in connected_components(table).collect()} == expected

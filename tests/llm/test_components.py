"""Components of random links, long chains and hubs."""

import random

from gridbook.llm.components import connected_components, with_links


def test_chains_hubs_and_cycles(spark):
    rng = random.Random(9)
    chain = list(range(1000, 1200))
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:], strict=False), *[(5, i) for i in range(6, 400)], (401, 402), (402, 403), (403, 401), (7, 7), (402, 401), (None, 3)]
    links += [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)]
    top = {}

    def find(x):
        while top.setdefault(x, x) != x:
            x = top[x]
        return x

    for a, b in links:
        if a is not None:
            x, y = sorted((find(a), find(b)))
            top[y] = x
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: find(i) for i in top if find(i) != i}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_more_links_join_known_components(spark):
    known = connected_components(spark.createDataFrame([(1, 2), (2, 3), (5, 6), (8, 9)], "a bigint, b bigint"))
    more = spark.createDataFrame([(3, 6), (9, 20), (30, 31), (6, 3)], "a bigint, b bigint")
    assert sorted(map(tuple, with_links(known, more).select("node", "component").collect())) == [
        (2, 1), (3, 1), (5, 1), (6, 1), (9, 8), (20, 8), (31, 30)]

"""Connected components of a long chain, a star and lone nodes."""

import random

from basketlake.operators.graph import connected_components


def test_long_chain_is_one_component(spark):
    ids = list(range(4000))
    random.Random(1).shuffle(ids)
    edges = list(zip(ids, ids[1:])) + [(9000, 9000), (9002, 9001), (9003, 9002), (9002, 9001), (None, 5)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()))
    assert got == {**{i: 0 for i in ids}, 9000: 9000, 9001: 9001, 9002: 9001, 9003: 9001}

import random

import pytest
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components


@pytest.mark.parametrize("edges_per_task", [0, 30, 1000])
def test_components_are_independent_of_contraction_threshold(spark, edges_per_task):
    nodes = [2**62 - n for n in random.Random(0).sample(range(1000), 80)]
    chain = nodes[:50]
    star = nodes[50:79]
    self_loop = nodes[79:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star * 2),
        (self_loop[0], self_loop[0]),
    ]
    labels_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_task
    )
    components = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(members for _, members in components) == sorted(
        map(sorted, (chain, star, self_loop))
    )
    assert all(component in members for component, members in components)

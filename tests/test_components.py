"""Connected components of an edge table."""

from mailspark.operators.components import components


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    edges = spark.createDataFrame([*chain, (5, 5), (9, 3), (3, 9), *[(50, i) for i in range(60, 90)]], "a long, b long")
    roots = {r.node: r.root for r in components(edges).collect()}
    assert roots == {**{i: 100 for i in range(101, 141)}, 9: 3, **{i: 50 for i in range(60, 90)}}

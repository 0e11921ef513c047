import numpy as np
import pytest

from intake.llm.vector_search import nearest_neighbours


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in vectors], "vec_id BIGINT, embedding ARRAY<DOUBLE>")


def expected(vectors, queries, k):
    """All products, ties by the smaller id."""
    return {
        q: [i for _, i in sorted((-float((np.array(a) * np.array(b)).sum()), i) for i, b in vectors if i != q and len(a) == len(b))[:k]]
        for q, a in queries
    }


def found(rows):
    out = {}
    for r in sorted(rows.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


@pytest.mark.parametrize("longest", [1, 10, 1e9])
def test_recall_with_a_vector_that_is_longer(spark, longest):
    own = np.random.default_rng(1).normal(size=(2000, 32))
    own /= np.sqrt((own**2).sum(1))[:, None]
    own[7] *= longest
    vectors = list(enumerate(own.tolist()))
    queries, df = vectors[::20], table(spark, vectors)
    wanted = expected(vectors, queries, 20)
    asked = df.where("vec_id % 20 = 0")
    assert found(nearest_neighbours(df, asked, factor=1.0, shard_rows=700)) == wanted
    near = found(nearest_neighbours(df, asked, shard_rows=700))
    assert sum(len(set(near[q]) & set(wanted[q])) for q in wanted) >= 0.9 * 20 * len(wanted)


def test_ties_go_to_the_smaller_id(spark):
    # All of these have the same product with the queries.
    vectors = [(i, [1.0, np.cos(i), np.sin(i)]) for i in range(1, 401)]
    df, asked = table(spark, vectors), table(spark, [(0, [1.0, 0, 0]), (3, [2.0, 0, 0])])
    for factor in (1.0, 1.3):
        near = found(nearest_neighbours(df, asked, factor=factor))
        assert near == {0: list(range(1, 21)), 3: [1, 2, *range(4, 22)]}


def test_odd_vectors(spark):
    odd = [(1, [1, 2]), (2, [1, 2]), (2, [1, 2]), (3, None), (4, [0, 0]), (5, [None, 1]), (6, [float("nan"), 1]), (7, [float("inf"), 1]), (None, [5, 5]), (8, [1, 1, 1]), (9, [3, 3, 3]), (10, []), (11, [-1, -1])]
    df = table(spark, odd)
    assert found(nearest_neighbours(df, df)) == {1: [2, 2, 11], 2: [1, 11], 8: [9], 9: [8], 11: [1, 2, 2]}
    assert nearest_neighbours(df.limit(0), df).count() == nearest_neighbours(df, df.limit(0)).count() == 0

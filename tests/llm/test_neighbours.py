import numpy as np

from ordermart.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def plain_nearest(rows, query, k):
    vectors = {n: np.array(v, np.float32).astype(float) for n, v in rows}
    own = vectors.pop(query)
    scores = {n: float(v @ own / np.sqrt((v @ v) * (own @ own))) for n, v in vectors.items()}
    return sorted(scores, key=lambda n: (-round(scores[n], 12), n))[:k], scores


def test_recall_ranks_and_scores(spark):
    random = np.random.default_rng(6)
    rows = [(n, random.normal(size=16).astype(np.float32).tolist()) for n in range(1500)]
    table = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    found = {}
    for row in nearest(table, table.where("vec_id % 50 = 0"), 5).collect():
        found.setdefault(row.query_id, []).append((row["rank"], row.vec_id, row.score))
    right = 0
    for query in range(0, 1500, 50):
        best, scores = plain_nearest(rows, query, 5)
        got = sorted(found[query])
        assert [rank for rank, *_ in got] == [1, 2, 3, 4, 5]
        assert all(abs(score - scores[n]) < 1e-12 for _, n, score in got)
        right += len({n for _, n, _ in got} & set(best))
    assert right / (5 * 30) >= 0.9


def test_equal_unusable_and_few_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(n, [1.0, 2.0], "x") for n in range(9, 0, -1)]
    rows += [(0, [2.0, 4.0], "x"), (10, None, "x"), (11, [0.0, 0.0], "x"), (12, [nan, 1.0], "x"), (13, [inf, 1.0], "x"), (14, [None, 1.0], "x"), (None, [1.0, 2.0], "x"), (3, [1.0, 2.0], "x"), (20, [-1.0, 0.0], "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = nearest(table, table.where("vec_id IN (0, 2, 10, 11)"), 3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(0, 1), (0, 2), (0, 3), (2, 0), (2, 1), (2, 3)]
    two = table.where("vec_id IN (1, 20)")
    assert [(r.query_id, r.vec_id) for r in nearest(two, two, 5).orderBy("query_id").collect()] == [(1, 20), (20, 1)]
    assert nearest(table.limit(0), table, 3).count() == nearest(table, table.limit(0), 3).count() == 0


def test_index_is_not_joined_with_the_queries(spark):
    table = spark.createDataFrame([(n, [float(n), 1.0], "x") for n in range(100)], SCHEMA)
    plan = nearest(table, table.where("vec_id % 50 = 0"), 5)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Broadcast" not in plan

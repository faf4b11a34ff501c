import numpy as np

from cinecrate.llm.top_k_search import best_in_blocks, top_k


def brute_force(rows, k):
    ids = np.array([i for i, _ in rows])
    whole = np.floor(64 * np.array([v for _, v in rows]))
    found = set()
    for at in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[at]
        others = [j for j in np.lexsort((ids, -scores)) if j != at][:k]
        found |= {(int(ids[at]), rank + 1, int(ids[j]), int(scores[j])) for rank, j in enumerate(others)}
    return found


def test_top_k_matches_brute_force_with_ties_and_unusable_vectors(spark):
    draw = np.random.default_rng(1)
    rows = [(i, (draw.integers(-3, 4, 6) / 8).tolist()) for i in range(400)]
    rows += [(i, rows[0][1]) for i in range(400, 520)]
    odd = [(1000, None), (1020, [float("inf")] * 6), (1040, [None] * 6), (1060, [])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<double>, score int")
    got = top_k(frame, "id % 20 = 0", k=7).collect()
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in got} == brute_force(rows, 7)
    assert len(got) == 26 * 7


def test_fewer_vectors_than_asked_for(spark):
    frame = spark.createDataFrame([(0, [1.0]), (3, [2.0]), (4, [-1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in top_k(frame, "id = 0", k=20).orderBy("rank").collect()] == [
        (0, 1, 3, 64 * 128), (0, 2, 4, -64 * 64)]
    assert top_k(frame.limit(0), "id = 0").count() == 0


def test_negative_ids_are_found(spark):
    frame = spark.createDataFrame([(0, [1.0]), (-3, [2.0]), (-1, [1.0]), (4, [-1.0])], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in top_k(frame, "id = 0", k=3).orderBy("rank").collect()] == [-3, -1, 4]


def test_blocks_below_the_bound_are_not_scored():
    rows = np.zeros((1280, 2))
    rows[:3] = [[9, 0], [8, 0], [7, 0]]
    ids, best = best_in_blocks(np.array([-1]), np.array([[1.0, 0.0]]), np.array([1.0]), np.arange(1280), rows, 5)
    assert ids.tolist() == [[0, 1, 2, -1, -1]] and best[0, :3].tolist() == [9, 8, 7]

import numpy as np
import pytest

from threadlens.operators import nmf


def _matrix(spark, dense: np.ndarray, partitions: int):
    rows = []
    for i, row in enumerate(dense):
        idx = np.nonzero(row)[0]
        rows.append((f"p{i:04d}", [int(j) for j in idx], [float(row[j]) for j in idx]))
    df = spark.createDataFrame(rows, "post_id string, term_ids array<int>, weights array<double>")
    return df.repartition(partitions)


def _planted(seed=0, n_docs=240, n_terms=60, k=4):
    rng = np.random.default_rng(seed)
    x = np.zeros((n_docs, n_terms))
    block = n_terms // k
    for i in range(n_docs):
        t = i % k
        cols = rng.choice(np.arange(t * block, (t + 1) * block), size=6, replace=False)
        x[i, cols] = rng.uniform(0.5, 1.5, size=6)
        x[i] /= np.linalg.norm(x[i])
    return x


@pytest.fixture(scope="module")
def planted(spark):
    x = _planted()
    return x, _matrix(spark, x, 4)


def test_fit_recovers_planted_blocks_and_error_falls(spark, planted):
    x, matrix = planted
    fit = nmf.fit_nmf(matrix, x.shape[1], k=4, max_iter=60, tol=1e-6)
    assert (fit.h >= 0).all()
    errors = [e for _, e, _ in fit.trace]
    assert all(b <= a + 1e-9 for a, b in zip(errors, errors[1:]))
    block = x.shape[1] // 4
    owners = sorted(int(np.argmax([fit.h[t, b * block:(b + 1) * block].sum() for b in range(4)]))
                    for t in range(4))
    assert owners == [0, 1, 2, 3]
    w = {r.post_id: r.weights for r in nmf.document_topics(matrix, fit.h).collect()}
    assert all(min(v) >= 0 for v in w.values())
    # every document's heaviest topic is the one owning its block
    topic_of_block = {int(np.argmax([fit.h[t, b * block:(b + 1) * block].sum() for b in range(4)])): t
                      for t in range(4)}
    for pid, weights in w.items():
        assert int(np.argmax(weights)) == topic_of_block[int(pid[1:]) % 4]


def test_partitioning_does_not_change_the_fit(spark, planted):
    x, _ = planted
    one = nmf.fit_nmf(_matrix(spark, x, 1), x.shape[1], k=4, max_iter=15, tol=0)
    many = nmf.fit_nmf(_matrix(spark, x, 6), x.shape[1], k=4, max_iter=15, tol=0)
    np.testing.assert_allclose(one.h, many.h, rtol=1e-6, atol=1e-9)


def test_diagnostics_equal_dense_numpy(spark):
    rng = np.random.default_rng(3)
    x = np.where(rng.uniform(size=(30, 12)) < 0.3, rng.uniform(size=(30, 12)), 0.0)
    x[5] = 0.0
    w = rng.uniform(size=(30, 3))
    h = rng.uniform(size=(3, 12))
    # the post without terms still has a W row and counts in the error
    matrix = spark.createDataFrame(
        [(f"p{i:04d}", [int(j) for j in np.nonzero(x[i])[0]], [float(v) for v in x[i][np.nonzero(x[i])[0]]])
         for i in range(30) if i != 5], "post_id string, term_ids array<int>, weights array<double>")
    doc = spark.createDataFrame([(f"p{i:04d}", [float(v) for v in w[i]]) for i in range(30)],
                                "post_id string, weights array<double>")
    terms = spark.createDataFrame([(j, [float(v) for v in h[:, j]]) for j in range(12)],
                                  "term_id int, weights array<double>")
    got = nmf.model_diagnostics(matrix, doc, terms, 30, 12, 3).first()
    assert got.n_documents == 30 and got.n_terms == 12 and got.n_topics == 3
    assert got.reconstruction_error == pytest.approx(np.linalg.norm(x - w @ h), rel=1e-9)


def test_assign_topics_ties_and_zero_rows(spark):
    df = spark.createDataFrame([("a", [0.0, 0.0, 0.0]), ("b", [0.2, 0.5, 0.5]), ("c", [0.9, 0.1, 0.0])],
                               "post_id string, weights array<double>")
    got = {r.post_id: (r.topic_id, r.topic_weight) for r in nmf.assign_topics(df).collect()}
    assert got == {"a": (0, 0.0), "b": (1, 0.5), "c": (0, 0.9)}


def test_solve_w_matches_projected_least_squares():
    rng = np.random.default_rng(1)
    h = rng.uniform(size=(3, 8))
    x = rng.uniform(size=(5, 8))
    w = nmf.solve_w(x @ h.T, h @ h.T, sweeps=500)
    assert (w >= 0).all()
    grad = w @ (h @ h.T) - x @ h.T
    assert np.all(np.abs(grad[w > 1e-9]) < 1e-6)
    assert np.all(grad[w <= 1e-9] >= -1e-6)


def _decode(blocks_df):
    out = {}
    for r in blocks_df.collect():
        indptr = np.frombuffer(r.indptr, dtype=np.int64)
        indices = np.frombuffer(r.indices, dtype=np.int32)
        data = np.frombuffer(r.data, dtype=np.float64)
        for i, pid in enumerate(r.post_ids):
            lo, hi = indptr[i], indptr[i + 1]
            out[pid] = (indices[lo:hi].tolist(), data[lo:hi].tolist())
    return out


def test_blocks_round_trip_rows_exactly(spark):
    x = _planted(seed=3, n_docs=50, n_terms=20, k=2)
    x[7] = 0.0
    x[11] = 0.0
    x[20, :] = np.linspace(0.1, 2.0, 20)
    matrix = _matrix(spark, x, 3)
    blocks = nmf.matrix_blocks(matrix, max_nnz=10)
    got = _decode(blocks)
    want = {r.post_id: (list(r.term_ids), list(r.weights)) for r in matrix.collect()}
    assert got == want
    sizes = [len(np.frombuffer(r.indices, dtype=np.int32)) for r in blocks.collect()]
    assert max(sizes) == 20 and all(s <= 10 for s in sizes if s != 20)


def test_fit_on_blocks_equals_fit_on_rows(spark, planted):
    x, matrix = planted
    blocks = nmf.matrix_blocks(matrix, max_nnz=50).cache()
    on_rows = nmf.fit_nmf(matrix, x.shape[1], k=4, max_iter=10, tol=0)
    on_blocks = nmf.fit_nmf(blocks, x.shape[1], k=4, max_iter=10, tol=0)
    assert np.allclose(on_rows.h, on_blocks.h, atol=1e-9)
    assert np.allclose([e for _, e, _ in on_rows.trace], [e for _, e, _ in on_blocks.trace])
    w_rows = {r.post_id: r.weights for r in nmf.document_topics(matrix, on_rows.h).collect()}
    w_blocks = {r.post_id: r.weights for r in nmf.document_topics(blocks, on_rows.h).collect()}
    assert w_rows.keys() == w_blocks.keys()
    assert all(np.allclose(w_rows[p], w_blocks[p]) for p in w_rows)
    blocks.unpersist()


def test_diagnostics_join_posts_not_their_terms(spark):
    packed = spark.createDataFrame([("a", [0, 1], [0.6, 0.8]), ("b", [1], [1.0])],
                                   "post_id string, term_ids array<int>, weights array<double>")
    weights = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 1.0]), ("c", [0.5, 0.0])],
                                    "post_id string, weights array<double>")
    terms = spark.createDataFrame([(0, [0.6, 0.0]), (1, [0.0, 1.0])], "term_id int, weights array<double>")
    found = nmf.model_diagnostics(packed, weights, terms, 3, 2, 2)
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()
    assert abs(found.first().reconstruction_error - (0.8 ** 2 + 0.3 ** 2) ** 0.5) < 1e-12


def test_matrix_keeps_the_terms_of_a_post_without_an_id(spark):
    from threadlens.plans import topics

    posts = spark.createDataFrame([("a", "red fox"), (None, "red fox"), ("b", "red"), ("c", "")],
                                  "post_id string, document string")
    stops = spark.createDataFrame([], "word string")
    _, matrix, n_docs = topics.build_matrix(posts, stops, min_df=1, max_df=1.0)
    found = {r.post_id: r.term_ids for r in matrix.collect()}
    assert n_docs == 4 and found["c"] == [] and len(found[None]) == 3 and found[None] == found["a"]

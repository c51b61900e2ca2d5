import numpy as np
import pytest
from pyspark.sql import functions as F

from threadlens.llm import queries, whitening


def vectors(spark, rows):
    return spark.createDataFrame([(n, None if r is None else [None if x is None else float(x) for x in r])
                                  for n, r in enumerate(rows)], "id bigint, vector array<double>").repartition(3)


@pytest.mark.parametrize("spectrum", [[9, 5, 2, 1, 0.5, 0.1], [4, 4, 4, 1, 1, 0], [1, 1 - 1e-12, 1 - 1e-9, 0.5, 0, 0],
                                      [7, 0, 0, 0, 0, 0], [0] * 6, [1e-200] * 3 + [0] * 3])
def test_eigenpairs_of_close_equal_and_zero_eigenvalues(spectrum):
    basis, _ = np.linalg.qr(np.random.default_rng(4).standard_normal((6, 6)))
    for turned in (basis, np.eye(6)):
        matrix = turned @ np.diag(spectrum) @ turned.T
        matrix = (matrix + matrix.T) / 2
        values, found = whitening.leading_eigenpairs(matrix, 4)
        size = max(spectrum)
        assert values == pytest.approx(sorted(spectrum, reverse=True)[:4], abs=1e-14 * size)
        assert np.abs(found @ found.T - np.eye(4)).max() < 1e-12
        assert np.abs(matrix @ found.T - found.T * values).max() <= 1e-13 * size


def test_eigenpairs_equal_a_dense_solver():
    draw = np.random.default_rng(1)
    for size in (1, 2, 3, 64):
        sample = draw.standard_normal((200, size)) * np.linspace(1, 3, size)
        matrix, count = sample.T @ sample, min(size, 8)
        values, found = whitening.leading_eigenpairs(matrix, count)
        known, wanted = np.linalg.eigh(matrix)
        assert values == pytest.approx(known[::-1][:count], rel=1e-12)
        assert np.abs((found @ wanted[:, ::-1][:, :count]) ** 2 - np.eye(count)).max() < 1e-9


def test_whitened_vectors_have_unit_covariance(spark):
    draw = np.random.default_rng(2)
    rows = np.floor(draw.standard_normal((500, 5)) @ draw.standard_normal((5, 5)) * 1000) + 100_000
    df = vectors(spark, rows)
    fitted = whitening.fit_whitening(df, "vector", 3)
    assert fitted.count == 500 and fitted.sums.tolist() == rows.sum(axis=0).tolist()
    out = fitted.whiten(df, "vector")
    known, basis = np.linalg.eigh(np.cov(rows.T, bias=True))
    want = (rows - rows.mean(axis=0)) @ basis[:, ::-1][:, :3] / np.sqrt(known[::-1][:3])
    got = np.array([r.whitened for r in out.orderBy("id").collect()])
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    assert fitted.identity_error(out) < 1e-10
    assert fitted.explained == pytest.approx((known[::-1][:3] / known.sum()).tolist())


def test_odd_vectors_and_empty_table(spark):
    rows = [[1, 2], [1, 2], [4, 0], [0, 7], None, [], [None, 1], [float("nan"), 1], [float("inf"), 0], [1, 2, 3]]
    df = vectors(spark, rows).withColumns({"whitened": F.lit("clash"), "row": F.lit("clash"), "size": F.lit("clash")})
    fitted = whitening.fit_whitening(df, "vector")
    assert (fitted.size, fitted.count, len(fitted.variances)) == (2, 4, 2)
    out = fitted.whiten(df, "vector")
    assert sorted(r.id for r in out.collect()) == [0, 1, 2, 3] and fitted.identity_error(out) < 1e-12
    for few in (df.limit(0), df.where("id < 2")):
        none = whitening.fit_whitening(few, "vector")
        assert not len(none.variances) and none.identity_error(few) == 0.0
        assert all(r.whitened == [] for r in none.whiten(few, "vector").collect())


def test_query_is_exact_on_whole_numbers(spark, small_dir):
    got = queries.whitened_embeddings(spark, small_dir).collect()
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    x = {r.vec_id: [int(np.floor(1024 * c)) + 100_000 for c in r.embedding] for r in table}
    n, sums = len(x), [sum(column) for column in zip(*x.values())]
    assert len(got) == 8 * n and {r.n for r in got} == {n} and got[0].identity_error < 1e-12
    assert {(r.vec_id, r.deviation) for r in got} == {
        (i, sum((n * a - s) ** 2 for a, s in zip(row, sums))) for i, row in x.items()}
    known = np.linalg.eigvalsh(np.cov(np.array(list(x.values())).T, bias=True))[::-1]
    assert sorted({r.explained for r in got}, reverse=True) == pytest.approx((known[:8] / known.sum()).tolist())

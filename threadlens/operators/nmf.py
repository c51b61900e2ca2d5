"""Distributed non-negative matrix factorisation of the TF-IDF matrix.

Model: X (posts x terms, sparse) ~ W H with W, H >= 0, minimising
1/2 ||X - W H||_F^2 without regularisation.

The matrix is held as one sparse row per post ``(post_id, term_ids, weights)``,
checkpointed to the shared checkpoint folder. For the repeated passes of the
fit, the rows of each Arrow batch are stacked into compressed sparse row
blocks held in binary columns and cached, so a pass hands Python a few large
buffers instead of converting every post's arrays again. H (topics x terms)
is bounded by the vocabulary cap, so it lives on the driver and is broadcast.

* Start (NNDSVD, Boutsidis and Gallopoulos): the leading singular vectors of X
  come from randomized subspace iteration (Halko, Martinsson and Tropp): each
  pass broadcasts a terms x l block Q and sums X^T (X Q) over partitions. One
  more pass sums the squared positive and negative parts of each left singular
  vector, which decides the sign NNDSVD keeps.
* Iterate: each partition solves its rows of W exactly (non-negative
  coordinate descent against H H^T) and emits its share of W^T X and W^T W.
  Spark sums these shares; the driver then updates H by HALS sweeps (Cichocki
  and Phan), at a cost independent of the number of posts. W is solved afresh
  in every pass, so lineage never grows.
* Error: ||X - W H||^2 = ||X||^2 - 2 <W^T X, H> + <W^T W, H H^T>, from the same
  sums, so W H is never formed.
* Stop when the relative error change is below ``tol`` or after ``max_iter``.
* Finally each topic is rescaled so that its W column and H row have equal
  norms, and W is solved once more for every post.

Every pass moves only topics x terms partial sums per partition through the
shuffle, whatever the number of posts.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.session import checkpoint_dir

log = logging.getLogger(__name__)

N_TOPICS = 10
MAX_ITER = 400
TOL = 1e-3  # share of the gain so far below which an iteration is the last
SEED = 42
TOP_TERMS = 8
OVERSAMPLE = 10
POWER_ITERS = 3
W_SWEEPS = 60
H_SWEEPS = 10
CHUNK = 4096
LANES = 32  # groups of partitions whose partial sums are added up first
EPS = 1e-12


# ---------------------------------------------------------------- partition kernels

def _csr(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row index per non-zero, term index, value and row count of a batch."""
    ids = batch.column("term_ids")
    vals = batch.column("weights")
    lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    indices = pc.list_flatten(ids).to_numpy(zero_copy_only=False).astype(np.int64)
    data = pc.list_flatten(vals).to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return rows, indices, data, len(lengths)


# A block holds at most this many non-zeros (plus one post's worth), about 24 MB.
BLOCK_NNZ = 2_000_000

_BLOCK_SCHEMA = T.StructType([
    T.StructField("post_ids", T.ArrayType(T.StringType())),
    T.StructField("indptr", T.BinaryType()),
    T.StructField("indices", T.BinaryType()),
    T.StructField("data", T.BinaryType()),
])
_BLOCK_COLUMNS = [f.name for f in _BLOCK_SCHEMA.fields]


def _is_blocked(matrix: DataFrame) -> bool:
    return "indptr" in matrix.columns


def matrix_blocks(matrix: DataFrame, id_col: str = "post_id",
                  max_nnz: int = BLOCK_NNZ) -> DataFrame:
    """Stack sparse rows into CSR blocks ``(post_ids, indptr, indices, data)``.

    Each block covers consecutive rows of one Arrow batch, with at most
    ``max_nnz`` non-zeros unless a single row has more. ``indptr`` holds int64
    row offsets, ``indices`` int32 term ids and ``data`` float64 weights.
    """
    def run(batches):
        for batch in batches:
            rows, indices, data, n = _csr(batch)
            if n == 0:
                continue
            indptr = np.zeros(n + 1, dtype=np.int64)
            np.cumsum(np.bincount(rows, minlength=n), out=indptr[1:])
            ids = batch.column(id_col).cast(pa.string())
            start = 0
            while start < n:
                end = int(np.searchsorted(indptr, indptr[start] + max_nnz, side="right")) - 1
                end = min(max(end, start + 1), n)
                lo, hi = int(indptr[start]), int(indptr[end])
                post_ids = pa.ListArray.from_arrays(pa.array([0, end - start], pa.int32()),
                                                    ids.slice(start, end - start))
                yield pa.RecordBatch.from_arrays([
                    post_ids,
                    pa.array([(indptr[start:end + 1] - lo).tobytes()], pa.binary()),
                    pa.array([indices[lo:hi].astype(np.int32).tobytes()], pa.binary()),
                    pa.array([data[lo:hi].tobytes()], pa.binary()),
                ], names=_BLOCK_COLUMNS)
                start = end

    return matrix.select(id_col, "term_ids", "weights").mapInArrow(run, _BLOCK_SCHEMA)


def _pieces(batch: pa.RecordBatch):
    """CSR pieces ``(rows, indices, data, n, ids)`` of a batch of rows or of blocks;
    ``ids`` is the Arrow array of post ids, or None when not selected."""
    if "indptr" not in batch.schema.names:
        ids = batch.column("post_id") if "post_id" in batch.schema.names else None
        yield (*_csr(batch), ids)
        return
    has_ids = "post_ids" in batch.schema.names
    for i in range(batch.num_rows):
        indptr = np.frombuffer(batch.column("indptr")[i].as_buffer(), dtype=np.int64)
        indices = np.frombuffer(batch.column("indices")[i].as_buffer(), dtype=np.int32)
        data = np.frombuffer(batch.column("data")[i].as_buffer(), dtype=np.float64)
        n = len(indptr) - 1
        rows = np.repeat(np.arange(n), np.diff(indptr))
        ids = batch.column("post_ids")[i].values if has_ids else None
        yield rows, indices.astype(np.int64), data, n, ids


def cached_blocks(matrix: DataFrame) -> tuple[DataFrame, bool]:
    """The matrix as cached CSR blocks, and whether this call cached them."""
    if _is_blocked(matrix):
        return matrix, False
    return matrix_blocks(matrix).persist(StorageLevel.MEMORY_AND_DISK), True


def _payload(matrix: DataFrame) -> DataFrame:
    """The columns a partial-sum pass reads, in either form."""
    if _is_blocked(matrix):
        return matrix.select("indptr", "indices", "data")
    return matrix.select("term_ids", "weights")


def times_dense(rows, indices, data, n, dense_t: np.ndarray) -> np.ndarray:
    """X_batch @ D^T for D given as (r x terms): result (n x r)."""
    out = np.empty((n, dense_t.shape[0]))
    for j in range(dense_t.shape[0]):
        out[:, j] = np.bincount(rows, weights=data * dense_t[j, indices], minlength=n)
    return out


def _transpose_times(rows, indices, data, n_terms, left: np.ndarray) -> np.ndarray:
    """X_batch^T @ L for L (n x r): result (r x terms)."""
    out = np.empty((left.shape[1], n_terms))
    for j in range(left.shape[1]):
        out[j] = np.bincount(indices, weights=data * left[rows, j], minlength=n_terms)
    return out


def solve_w(r: np.ndarray, gram: np.ndarray, sweeps: int = W_SWEEPS) -> np.ndarray:
    """Non-negative least squares rows: argmin_w>=0 w G w^T - 2 w r^T, per row.

    Warm start from the clipped unconstrained solution, then coordinate
    descent sweeps (one topic at a time, all rows at once).
    """
    k = gram.shape[0]
    w = np.maximum(r @ np.linalg.pinv(gram), 0.0)
    diag = np.diag(gram).copy()
    for _ in range(sweeps):
        biggest = 0.0
        for t in range(k):
            if diag[t] <= EPS:
                w[:, t] = 0.0
                continue
            new = np.maximum(w[:, t] + (r[:, t] - w @ gram[:, t]) / diag[t], 0.0)
            biggest = max(biggest, float(np.max(np.abs(new - w[:, t]), initial=0.0)))
            w[:, t] = new
        if biggest < 1e-10:
            break
    return w


def _pack(vec: np.ndarray, n_chunks: int) -> pa.RecordBatch:
    padded = np.zeros(n_chunks * CHUNK)
    padded[: vec.size] = vec
    offsets = pa.array(np.arange(0, n_chunks * CHUNK + 1, CHUNK, dtype=np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(n_chunks, dtype=np.int32)), pa.ListArray.from_arrays(offsets, pa.array(padded))],
        names=["chunk", "values"])


_PARTIAL_SCHEMA = T.StructType([T.StructField("chunk", T.IntegerType()),
                                T.StructField("values", T.ArrayType(T.DoubleType()))])


def sum_partials(matrix: DataFrame, kernel, size: int) -> np.ndarray:
    """Run ``kernel`` over the CSR pieces of every partition and sum its flat
    partial vectors.

    Each partition's partial travels as rows of ``CHUNK`` doubles, one per
    chunk. Spark sums them with the vector sum of ``Summarizer`` in two levels,
    first within each of ``LANES`` groups of partitions and then over the groups,
    so no task adds up the chunks of all partitions. Only the ``size`` totals
    reach the driver.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    n_chunks = -(-size // CHUNK)

    def run(batches):
        acc = np.zeros(size)
        for batch in batches:
            for rows, idx, data, n, _ in _pieces(batch):
                if n:
                    acc += kernel(rows, idx, data, n)
        yield _pack(acc, n_chunks)

    partials = (_payload(matrix).mapInArrow(run, _PARTIAL_SCHEMA)
                .select("chunk", (F.spark_partition_id() % LANES).alias("lane"), array_to_vector("values").alias("values")))
    by_lane = partials.groupBy("chunk", "lane").agg(Summarizer.sum(F.col("values")).alias("values"))
    sums = by_lane.groupBy("chunk").agg(Summarizer.sum(F.col("values")).alias("total"))
    out = np.zeros(n_chunks * CHUNK)
    for row in sums.collect():
        out[row.chunk * CHUNK:(row.chunk + 1) * CHUNK] = row.total.toArray()
    return out[:size]


# ---------------------------------------------------------------- start

@dataclass
class Start:
    """``h`` with the leading singular values; the positive part of X ``left`` is the start of W."""

    h: np.ndarray
    singular_values: np.ndarray
    left: np.ndarray
    x_norm2: float = 0.0


def nndsvd_start(matrix: DataFrame, n_terms: int, k: int = N_TOPICS, seed: int = SEED,
                 oversample: int = OVERSAMPLE, power_iters: int = POWER_ITERS) -> Start:
    """Non-negative starting H from the top ``k`` singular triplets of X."""
    if power_iters < 1:
        raise ValueError("need at least one pass over the matrix (power_iters >= 1)")
    matrix, owned = cached_blocks(matrix)
    try:
        return _nndsvd(matrix, n_terms, k, seed, oversample, power_iters)
    finally:
        if owned:
            matrix.unpersist()


def _nndsvd(matrix: DataFrame, n_terms: int, k: int, seed: int, oversample: int,
            power_iters: int) -> Start:
    spark = matrix.sparkSession
    sc = spark.sparkContext
    l = min(k + oversample, n_terms)
    rng = np.random.default_rng(seed)
    q, _ = np.linalg.qr(rng.standard_normal((n_terms, l)))
    basis, gram, x2 = q, None, 0.0
    for it in range(power_iters):
        bq = sc.broadcast(q.T.copy())

        def kernel(rows, idx, data, n, bq=bq, first=it == 0):
            y = times_dense(rows, idx, data, n, bq.value)
            part = _transpose_times(rows, idx, data, n_terms, y).ravel()
            # the first pass also sums ||X||^2, which the fit needs for its error
            return np.append(part, float(data @ data)) if first else part

        sums = sum_partials(matrix, kernel, l * n_terms + (it == 0))
        if it == 0:
            x2 = float(sums[-1])
        z = sums[: l * n_terms].reshape(l, n_terms).T
        bq.unpersist()
        basis, gram = q, q.T @ z
        q, _ = np.linalg.qr(z)
    # Rayleigh-Ritz on the last basis: Q^T X^T X Q = U S^2 U^T, right vectors Q U
    evals, evecs = np.linalg.eigh((gram + gram.T) / 2.0)
    order = np.argsort(evals)[::-1][:k]
    sigma = np.sqrt(np.maximum(evals[order], 0.0))
    v = basis @ evecs[:, order]
    bv = sc.broadcast((v / np.maximum(sigma, EPS)).T.copy())

    def sign_kernel(rows, idx, data, n):
        u = times_dense(rows, idx, data, n, bv.value)
        return np.concatenate([np.sum(np.maximum(u, 0) ** 2, axis=0),
                               np.sum(np.minimum(u, 0) ** 2, axis=0)])

    norms = sum_partials(matrix, sign_kernel, 2 * k)
    bv.unpersist()
    up, un = np.sqrt(norms[:k]), np.sqrt(norms[k:])
    h = np.zeros((k, n_terms))
    left = v / np.maximum(sigma, EPS)
    for j in range(k):
        vj = v[:, j]
        if j == 0:
            # the leading vectors of a non-negative matrix have one sign
            h[j] = np.sqrt(sigma[0]) * np.abs(vj)
            left[:, j] *= np.sqrt(sigma[0]) * (1 if up[0] >= un[0] else -1)
            continue
        vp, vn = np.maximum(vj, 0), np.maximum(-vj, 0)
        vpn, vnn = np.linalg.norm(vp), np.linalg.norm(vn)
        mp, mn = up[j] * vpn, un[j] * vnn
        if mp >= mn:
            h[j] = np.sqrt(sigma[j] * mp) * vp / max(vpn, EPS)
            left[:, j] *= np.sqrt(sigma[j] * mp) / max(up[j], EPS)
        else:
            h[j] = np.sqrt(sigma[j] * mn) * vn / max(vnn, EPS)
            left[:, j] *= -np.sqrt(sigma[j] * mn) / max(un[j], EPS)
    h[h < 1e-12] = 0.0
    return Start(h=h, singular_values=sigma, left=left, x_norm2=x2)


# ---------------------------------------------------------------- fit

@dataclass
class Fit:
    h: np.ndarray
    trace: list = field(default_factory=list)
    n_iter: int = 0
    start: Start | None = None
    x_norm2: float = 0.0


def _hals_update(h: np.ndarray, a: np.ndarray, b: np.ndarray, sweeps: int = H_SWEEPS) -> np.ndarray:
    """HALS sweeps on H given A = W^T X and B = W^T W; unused topics stay."""
    h = h.copy()
    for _ in range(sweeps):
        for t in range(h.shape[0]):
            if b[t, t] <= EPS:
                continue
            h[t] = np.maximum(h[t] + (a[t] - b[t] @ h) / b[t, t], 0.0)
    return h


def _error2(x2: float, a: np.ndarray, b: np.ndarray, h: np.ndarray) -> float:
    return max(x2 - 2.0 * float(np.sum(a * h)) + float(np.sum(b * (h @ h.T))), 0.0)


def prepare_matrix(packed: DataFrame) -> DataFrame:
    """Checkpoint the packed rows to the shared checkpoint folder.

    The checkpoint cuts the lineage back to the text jobs, so a lost executor
    re-reads its rows instead of recomputing the features. The fit caches its
    own block form of these rows for its repeated passes.
    """
    checkpoint_dir(packed.sparkSession)
    return packed.checkpoint(eager=True)


def fit_nmf(matrix: DataFrame, n_terms: int, k: int = N_TOPICS, max_iter: int = MAX_ITER,
            tol: float = TOL, seed: int = SEED, start: Start | None = None) -> Fit:
    """Fit H by alternating exact W solves and HALS updates of H.

    ``matrix`` holds ``(post_id, term_ids, weights)`` rows (see
    :func:`prepare_matrix`) or their blocks (see :func:`matrix_blocks`); rows
    are blocked and cached for the duration of the fit. It begins at ``start``,
    by default :func:`nndsvd_start`. Returns H balanced against W, and the error
    trace.
    """
    if k < 1 or max_iter < 1 or tol < 0:
        raise ValueError("need k >= 1, max_iter >= 1 and tol >= 0")
    if n_terms < k:
        raise ValueError(f"{n_terms} terms cannot carry {k} topics")
    matrix, owned = cached_blocks(matrix)
    try:
        return _fit(matrix, n_terms, k, max_iter, tol, start or nndsvd_start(matrix, n_terms, k, seed))
    finally:
        if owned:
            matrix.unpersist()


def _fit(matrix: DataFrame, n_terms: int, k: int, max_iter: int, tol: float, start: Start) -> Fit:
    sc = matrix.sparkSession.sparkContext
    x2 = start.x_norm2
    h = start.h
    trace = []
    prev = None
    size = k * n_terms + k * k
    b = np.eye(k)
    for it in range(1, max_iter + 1):
        bh = sc.broadcast(h)

        def kernel(rows, idx, data, n, bh=bh):
            hh = bh.value
            w = solve_w(times_dense(rows, idx, data, n, hh), hh @ hh.T)
            a_part = _transpose_times(rows, idx, data, hh.shape[1], w)
            return np.concatenate([a_part.ravel(), (w.T @ w).ravel()])

        sums = sum_partials(matrix, kernel, size)
        bh.unpersist()
        a = sums[: k * n_terms].reshape(k, n_terms)
        b = sums[k * n_terms:].reshape(k, k)
        h = _hals_update(h, a, b)
        err = float(np.sqrt(_error2(x2, a, b, h)))
        change = None if prev is None else abs(prev - err) / max(prev, EPS)
        trace.append((it, err, change))
        log.info("nmf iteration %s: error %.6f", it, err)
        # most of the error can never be explained, so progress is measured against
        # what the fit has gained so far
        if prev is not None and prev - err <= tol * (trace[0][1] - err):
            break
        prev = err
    # balance: equal norms of each W column and H row
    w_norm = np.sqrt(np.maximum(np.diag(b), 0.0))
    h_norm = np.linalg.norm(h, axis=1)
    scale = np.where((w_norm > EPS) & (h_norm > EPS), np.sqrt(w_norm / np.maximum(h_norm, EPS)), 1.0)
    h = h * scale[:, None]
    return Fit(h=h, trace=trace, n_iter=len(trace), start=start, x_norm2=x2)


def document_topics(matrix: DataFrame, h: np.ndarray, id_col: str = "post_id") -> DataFrame:
    """``(post_id, weights)``: every row's W solved against a fixed H."""
    bh = matrix.sparkSession.sparkContext.broadcast(h)
    schema = T.StructType([T.StructField(id_col, T.StringType()),
                           T.StructField("weights", T.ArrayType(T.DoubleType()))])

    def run(batches):
        hh = bh.value
        gram = hh @ hh.T
        for batch in batches:
            for rows, idx, data, n, ids in _pieces(batch):
                w = solve_w(times_dense(rows, idx, data, n, hh), gram) if n else np.zeros((0, hh.shape[0]))
                offsets = pa.array(np.arange(0, w.size + 1, hh.shape[0], dtype=np.int32))
                lists = pa.ListArray.from_arrays(offsets, pa.array(w.ravel()))
                yield pa.RecordBatch.from_arrays([ids.cast(pa.string()), lists], names=[id_col, "weights"])

    if _is_blocked(matrix):
        source = matrix.select(F.col("post_ids").alias("post_ids"), "indptr", "indices", "data")
    else:
        source = matrix.select(F.col(id_col).alias("post_id"), "term_ids", "weights")
    return source.mapInArrow(run, schema)


# ---------------------------------------------------------------- model tables

def factor_table(spark: SparkSession, h: np.ndarray) -> DataFrame:
    """H as ``(topic_id, term_id, weight)`` rows (non-zero weights only)."""
    import pandas as pd

    t, j = np.nonzero(h)
    pdf = pd.DataFrame({"topic_id": t.astype(np.int32), "term_id": j.astype(np.int32),
                        "weight": h[t, j].astype(np.float64)})
    return spark.createDataFrame(pdf, "topic_id int, term_id int, weight double")


def trace_table(spark: SparkSession, fit: Fit) -> DataFrame:
    """The error after each iteration and its relative change."""
    return spark.createDataFrame(
        fit.trace, "iteration int, reconstruction_error double, relative_change double")


def topic_top_terms(h_long: DataFrame, vocabulary: DataFrame, n: int = TOP_TERMS) -> DataFrame:
    """``(topic_id, top_terms)``: the ``n`` heaviest terms, heaviest first, ties by
    term id, joined by ", "."""
    from pyspark.sql import Window

    w = Window.partitionBy("topic_id").orderBy(F.desc("weight"), F.asc("term_id"))
    ranked = (h_long.join(vocabulary.select("term_id", "term"), "term_id")
              .withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n))
    return ranked.groupBy("topic_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_rank", "term"))),
                                 lambda s: s["term"]), ", ").alias("top_terms"))


def assign_topics(doc_topics: DataFrame, id_col: str = "post_id") -> DataFrame:
    """``(post_id, topic_id, topic_weight)``: the heaviest topic, lowest id on ties.

    All-zero weights give topic 0 with weight 0.
    """
    best = F.array_max("weights")
    return doc_topics.select(
        id_col,
        (F.array_position("weights", best) - 1).cast("int").alias("topic_id"),
        best.alias("topic_weight"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def _gram(df: DataFrame, col: str, k: int) -> Column:
    """Scalar subquery: the k x k sums of outer products of an array column."""
    v = F.col(col)
    sums = {(s, t): F.sum(v[s] * v[t]) for s in range(k) for t in range(s, k)}
    named = df.select(*[total.alias(f"_{s}_{t}") for (s, t), total in sums.items()])
    return named.select(F.array(*[f"_{min(s, t)}_{max(s, t)}" for s in range(k) for t in range(k)])).scalar()


def _projections(packed: DataFrame, h: np.ndarray, id_col: str) -> DataFrame:
    """``(post_id, squares, products)``: each row's squared norm and its products with the rows of H."""
    shared = packed.sparkSession.sparkContext.broadcast(h)
    schema = T.StructType([packed.schema[id_col], T.StructField("squares", T.DoubleType()),
                           T.StructField("products", T.ArrayType(T.DoubleType()))])

    def run(batches):
        for batch in batches:
            rows, idx, data, n = _csr(batch)
            products = times_dense(rows, idx, data, n, shared.value)
            offsets = pa.array(np.arange(n + 1, dtype=np.int32) * products.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array(np.bincount(rows, data * data, n)),
                 pa.ListArray.from_arrays(offsets, pa.array(products.ravel()))], names=schema.names)

    return packed.select(id_col, "term_ids", "weights").mapInArrow(run, schema)


def model_diagnostics(packed: DataFrame, doc_topics: DataFrame, term_topics: DataFrame,
                      n_documents: Column | int, n_terms: Column | int, k: int,
                      id_col: str = "post_id") -> DataFrame:
    """One row: documents, terms, topics and the Frobenius reconstruction error.

    ``packed`` holds the sparse rows of X, ``doc_topics`` ``(post_id, weights)``
    for every post (posts without terms included) and ``term_topics``
    ``(term_id, weights)`` the columns of H. Uses
    ||X - WH||^2 = ||X||^2 - 2 <X H^T, W> + <W^T W, H H^T>, so that only ``k``
    products per post meet the post's topics, not its terms.
    """
    columns = term_topics.select("term_id", "weights").collect()  # a capped vocabulary's
    h = np.zeros((k, 1 + max((r.term_id for r in columns), default=0)))
    for r in columns:
        h[:, r.term_id] = r.weights
    met = _projections(packed, h, id_col).join(doc_topics.select(id_col, "weights"), id_col, "left")
    sums = met.select(F.struct(F.sum("squares").alias("x2"), F.sum(_dot(F.col("products"), F.col("weights"))).alias("cross"))).scalar()
    gw = _gram(doc_topics, "weights", k)
    nd = F.lit(n_documents) if isinstance(n_documents, int) else n_documents
    nt = F.lit(n_terms) if isinstance(n_terms, int) else n_terms
    parts = packed.sparkSession.range(1).select(
        nd.cast("long").alias("n_documents"), nt.cast("long").alias("n_terms"), sums.alias("_sums"), gw.alias("_gw"))
    gh = F.array(*[F.lit(float(x)) for x in (h @ h.T).ravel()])
    err2 = (F.coalesce("_sums.x2", F.lit(0.0)) - F.lit(2.0) * F.coalesce("_sums.cross", F.lit(0.0))
            + F.coalesce(_dot(F.col("_gw"), gh), F.lit(0.0)))
    return parts.select(
        "n_documents", "n_terms", F.lit(k).cast("int").alias("n_topics"),
        F.sqrt(F.greatest(err2, F.lit(0.0))).alias("reconstruction_error"))


def term_topic_columns(h_long: DataFrame, k: int) -> DataFrame:
    """``(term_id, weights)``: the columns of H from its long form."""
    return h_long.groupBy("term_id").agg(
        F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda t: F.coalesce(
            F.try_element_at(F.map_from_entries(F.collect_list(F.struct("topic_id", "weight"))), t),
            F.lit(0.0))).alias("weights"))

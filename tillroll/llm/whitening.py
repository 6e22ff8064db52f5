"""Whiten embeddings: project them on their main directions, each scaled to unit variance.

The directions are the leading eigenvectors of the covariance, found by a Jacobi-Davidson
method that never builds the covariance. All it needs are products with it, and one Spark job
multiplies the covariance by a whole block of vectors at once:

* Rayleigh-Ritz in a small search space gives the best approximations so far.
* For each that is not exact yet, an inner MINRES solves the projected correction equation. The
  solvers of all pairs go in step, so a step costs one job.
* Approximations whose residual is down to rounding are locked, and the rest go on beside them.

The driver holds the search space only: a few dozen vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import saved

# Embeddings are fitted as whole multiples of 1 / SCALE.
SCALE = 256
# The search space restarts from its best vectors at SPACE times the number of wanted ones.
SPACE = 12
INNER_STEPS = 3
# As many pairs are improved at once, times the number of wanted ones: the others keep close eigenvalues apart.
GUARDED = 3
MAX_ROUNDS = 100

Product = Callable[[np.ndarray], np.ndarray]


def _orthonormal(new: np.ndarray, base: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the columns of ``new`` add to those of ``base``."""
    kept = base
    for v in new.T:
        size = np.linalg.norm(v)
        for _ in range(3):
            v = v - kept @ (kept.T @ v)
        if size > 0 and np.linalg.norm(v) > 1e-10 * size:
            v = v / np.linalg.norm(v)
            v = v - kept @ (kept.T @ v)
            kept = np.column_stack([kept, v / np.linalg.norm(v)])
    return kept[:, base.shape[1]:]


def _corrections(product: Product, vectors: np.ndarray, values: np.ndarray, residuals: np.ndarray, locked: np.ndarray,
                 steps: int) -> np.ndarray:
    """Solve each pair's correction equation by ``steps`` of MINRES, all pairs in step.

    For a pair (value, vector) it is P (A - value) P t = -residual, where P projects out the
    vector and the ``locked`` ones.
    """
    def project(block: np.ndarray) -> np.ndarray:
        for _ in range(2):
            block = block - locked @ (locked.T @ block)
            block = block - vectors * np.sum(vectors * block, axis=0)
        return block

    v = project(-residuals)
    beta = np.linalg.norm(v, axis=0)
    live = beta > 0
    v = v / np.where(live, beta, 1)
    before, w, w_before, found = np.zeros_like(v), np.zeros_like(v), np.zeros_like(v), np.zeros_like(v)
    eta, link = beta.copy(), np.zeros_like(beta)
    c, c_before, s, s_before = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        # A Lanczos step, then a Givens rotation that keeps the tridiagonal matrix triangular.
        moved = project(product(v) - v * values) - before * link
        alpha = np.sum(v * moved, axis=0)
        moved = moved - v * alpha
        next_link = np.linalg.norm(moved, axis=0)
        diagonal = c * alpha - c_before * s * link
        r1 = np.hypot(diagonal, next_link)
        r2, r3 = s * alpha + c_before * c * link, s_before * link
        live &= r1 > 1e-300
        r1 = np.where(live, r1, 1)
        c_before, c, s_before, s = c, diagonal / r1, s, next_link / r1
        w_before, w = w, np.where(live, (v - w_before * r3 - w * r2) / r1, 0)
        found = found + w * (c * eta)
        eta = -s * eta
        live &= next_link > 1e-14 * np.abs(values).max()
        before, v, link = v, np.where(live, moved / np.where(live, next_link, 1), 0), next_link
    return project(found)


def leading_eigenpairs(product: Product, dimensions: int, wanted: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit vectors as columns.

    ``product`` multiplies a symmetric matrix, none of whose eigenvalues is negative, by the columns of a block.
    """
    wanted = min(wanted, dimensions)
    space = _orthonormal(np.random.default_rng(seed).standard_normal((dimensions, min(dimensions, 3 * wanted))), np.zeros((dimensions, 0)))
    images = product(space)
    for _ in range(MAX_ROUNDS):
        inner = space.T @ images
        values, mix = np.linalg.eigh((inner + inner.T) / 2)
        values, mix = values[::-1], mix[:, ::-1]
        if space.shape[1] > SPACE * wanted:
            # Restart from the best vectors.
            values, mix = values[:3 * wanted], mix[:, :3 * wanted]
            space, images = space @ mix, images @ mix
            mix = np.eye(len(values))
        tried = min(GUARDED * wanted, len(values))
        vectors = space @ mix[:, :tried]
        residuals = images @ mix[:, :tried] - vectors * values[:tried]
        exact = np.linalg.norm(residuals, axis=0) <= 4 * np.sqrt(dimensions) * np.finfo(float).eps * max(values[0], 0)
        if exact[:wanted].all():
            break
        open_ = ~exact
        new = _corrections(product, vectors[:, open_], values[:tried][open_], residuals[:, open_], vectors[:, exact], INNER_STEPS)
        new = _orthonormal(new, space)
        if not new.shape[1]:
            break
        space, images = np.column_stack([space, new]), np.column_stack([images, product(new)])
    return values[:wanted], vectors[:, :wanted]


def is_usable(vector: Column) -> Column:
    """Whether ``vector`` is not null or empty and all its entries are finite."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centred_products(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, block: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each entry: the task's share of the sum of (x - mean) ((x - mean) . block)."""
    total = np.zeros((len(sums), block.shape[1]))
    for batch in batches:
        centred = (_matrix(batch.column("x")) * n - sums) / n
        total += centred.T @ (centred @ block)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["entry", "part"])


def _project(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, directions: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each vector's squared distance from the mean, times n squared, and its place along ``directions``."""
    for batch in batches:
        away = _matrix(batch.column("x")) * n - sums
        far = len(sums) * float(np.abs(away).max(initial=0)) ** 2 >= 2 ** 63
        exact = away.astype(object) if far else away
        distance = [str(d) for d in (exact * exact).sum(axis=1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(distance, pa.string()), pa.array(list(away / n @ directions), pa.list_(pa.float64()))],
            names=["id", "deviation", "whitened"])


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Each usable vector's coordinates on the leading ``components``, and how good the fit is.

    ``vectors`` has vec_id and embedding; other columns are ignored. An entry c counts as
    x = floor(256 c). The fit uses each distinct vector of such x once, so copies do not
    pull the directions. Null or empty vectors and those with null or non-finite entries are
    left out; repeated rows are returned as often as given; an empty table gives an empty result.
    All vectors must have one length and entries below 2^31.

    Returns vec_id, component (from 1), n (distinct vectors), deviation (squared distance of
    n x from the sum of the fitted ones, exact, as decimal; null above 38 digits), whitened,
    explained (the component's share of all variance) and identity_error (how far the whitened
    covariance is from the identity). A direction without variance has null in the last
    three but explained.
    """
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE) + F.lit(0).cast("long"))
    rows = vectors.where(is_usable(F.col("embedding"))).select(F.col("vec_id").cast("long").alias("id"), x.alias("x"))
    fitted = saved(rows.select("x").distinct(), "whitening-fit")
    n = fitted.count()
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    entries = fitted.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
    sums = np.array([total for _, total in entries])

    def product(block: np.ndarray) -> np.ndarray:
        parts = fitted.mapInArrow(partial(_centred_products, n=n, sums=sums, block=block), "entry long, part double")
        found = np.zeros(block.size)
        for entry, total in parts.groupBy("entry").agg(F.sum("part")).collect():
            found[entry] = total
        return found.reshape(block.shape) / n

    values, directions = leading_eigenpairs(product, len(sums), components)
    spread = values > len(sums) * np.finfo(float).eps * max(values[0], 0)
    scaled = directions[:, spread] / np.sqrt(values[spread])
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(spread.sum())).max()) if spread.any() else None
    variance = _total_variance(fitted, n, sums)
    places = F.array(*[F.struct(
        F.lit(i + 1).alias("component"), (F.get("whitened", int(spread[:i].sum())) if spread[i] else F.lit(None).cast("double")).alias("whitened"),
        F.lit(float(values[i]) / variance if variance else 0.0).alias("explained"),
        F.lit(error if spread[i] else None).cast("double").alias("identity_error")) for i in range(len(values))])
    placed = rows.mapInArrow(partial(_project, n=n, sums=sums, directions=scaled), "id long, deviation string, whitened array<double>")
    return placed.select("id", "deviation", F.explode(places).alias("at")).select(
        F.col("id").alias("vec_id"), "at.component", F.lit(n).cast("long").alias("n"),
        F.col("deviation").try_cast("decimal(38,0)").alias("deviation"), "at.whitened", "at.explained", "at.identity_error")


def _total_variance(fitted: DataFrame, n: int, sums: np.ndarray) -> float:
    """The trace of the covariance."""
    means = F.array(*[F.lit(float(s) / n) for s in sums])
    squares = F.aggregate(F.zip_with("x", means, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, b: a + b)
    return fitted.agg(F.sum(squares)).first()[0] / n

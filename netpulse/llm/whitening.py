"""Whiten embeddings: project them on the leading components of their covariance, each scaled to variance one.

The covariance matrix is never built. Spark multiplies it with a few columns at a time: every task centres its
vectors, projects them, and adds up what comes back; only sums of one number per dimension and column reach
the driver. The Jacobi-Davidson method finds the components from such products alone. A Rayleigh-Ritz step
gives the best components within a small subspace. For each that isn't exact yet, MINRES solves a correction
equation, projected away from what is found, and the corrections widen the subspace. Exact ones are locked.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from netpulse.session import new_table_path, ship_package, write_table
from netpulse.sources.tables import table

GUARDS = 8  # further components followed, so that none of the wanted ones is passed over
INNER_STEPS = 6
MAX_ROUNDS = 200
RESULT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"

Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system per column of ``right``, all advanced by the same products."""
    size = np.linalg.norm(right, axis=0)
    alive = np.where(size > 0, size, 1.0)
    before, now = np.zeros_like(right), right / alive
    found, way, way_before = (np.zeros_like(right) for _ in range(3))
    beta, left = np.zeros(len(size)), size.copy()
    cos, sin, cos_before, sin_before = np.ones_like(size), np.zeros_like(size), np.ones_like(size), np.zeros_like(size)
    for _ in range(steps):
        following = product(now) - before * beta
        alpha = np.sum(now * following, axis=0)
        following -= now * alpha
        beta_next = np.linalg.norm(following, axis=0)
        # The new column of the tridiagonal matrix, turned by the two rotations before it.
        over = sin_before * beta
        middle = cos_before * beta
        upper, pivot = cos * middle + sin * alpha, cos * alpha - sin * middle
        length = np.hypot(pivot, beta_next)
        length = np.where(length > 0, length, np.inf)
        cos_before, sin_before = cos, sin
        cos, sin = pivot / length, beta_next / length
        way, way_before = (now - way_before * over - way * upper) / length, way
        found += way * (cos * left)
        left = -sin * left
        before, now, beta = now, following / np.where(beta_next > 0, beta_next, np.inf), beta_next
    return found


def _orthonormal(columns: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to ``others``."""
    columns = columns / np.maximum(np.linalg.norm(columns, axis=0), 1e-300)
    for _ in range(2):  # the second pass removes what rounding left
        for known in others:
            columns = columns - known @ (known.T @ columns)
        left, sizes, _ = np.linalg.svd(columns, full_matrices=False)
        columns = left[:, sizes > 1e-10]
    return columns


def leading_eigenvectors(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix without negative ones, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix with a block of columns. Work ends when every residual is at the
    rounding error of the largest eigenvalue.
    """
    wanted = min(wanted, size)
    width = min(size, wanted + GUARDS)
    basis = _orthonormal(np.random.default_rng(0).normal(size=(size, width)))
    images = product(basis)
    locked, locked_images = np.zeros((size, 0)), np.zeros((size, 0))
    exact = np.finfo(float).eps * max(size, 64)
    for _ in range(MAX_ROUNDS):
        small = basis.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        residuals = images - basis * values
        residuals -= locked @ (locked.T @ residuals)
        largest = max(values[:1].tolist() + np.sum(locked * locked_images, axis=0).tolist() + [1e-300])
        done = np.linalg.norm(residuals, axis=0) <= exact * largest
        n_done = min(int(np.argmin(done)) if not done.all() else len(done), wanted - locked.shape[1])
        locked, locked_images = np.hstack([locked, basis[:, :n_done]]), np.hstack([locked_images, images[:, :n_done]])
        basis, images, values, residuals = basis[:, n_done:], images[:, n_done:], values[n_done:], residuals[:, n_done:]
        if locked.shape[1] == wanted:
            found = np.sum(locked * locked_images, axis=0)
            order = np.argsort(-found, kind="stable")
            return found[order], locked[:, order]
        if basis.shape[1] + locked.shape[1] + width > max(size, 4 * width):  # start again from the best part
            basis, images = basis[:, : 2 * width], images[:, : 2 * width]
        near = slice(0, width - locked.shape[1])
        known = np.hstack([locked, basis[:, near]])
        away = lambda block: block - known @ (known.T @ block)
        fixed = minres(lambda block: away(product(away(block)) - block * values[near]), -away(residuals[:, near]), INNER_STEPS)
        # A full subspace has no room left; what rounding allows is then reached by the next step.
        new = _orthonormal(fixed, locked, basis)[:, : size - locked.shape[1] - basis.shape[1]]
        if new.shape[1]:
            basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])
        else:
            basis = _orthonormal(basis, locked)
            images = product(basis)
    raise ArithmeticError("the components didn't become exact")


def whole_numbers(vectors: DataFrame, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """``vec_id`` and ``point``: floor(scale * c) + shift of each component; vectors that are null, or have null or non-finite components, are left out."""
    sound = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    point = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + shift)
    return vectors.where(F.col("embedding").isNotNull() & sound).select("vec_id", point.alias("point"))


def _block(points: pa.Array, size: int) -> np.ndarray:
    return points.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _added_up(points: DataFrame, size: int, work: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum over all points of the numbers that ``work`` makes of a block of them."""
    def add(batches):
        total = 0
        for batch in batches:
            total = total + work(_block(batch.column("point"), size))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["spot", "part"])

    rows = points.mapInArrow(add, f"spot int, part {kind}").groupBy("spot").agg(F.sum("part").alias("whole")).collect()
    return [r["whole"] for r in sorted(rows, key=lambda r: r["spot"])]


def whiten(points: DataFrame, components: int = 16) -> DataFrame:
    """The whitened coordinates of every row of ``points`` (``vec_id``, ``point``: whole numbers), one row per component.

    The components are fitted on the distinct points, so copies don't weigh more. ``n``: their number.
    ``deviation``: the sum over dimensions of (n * x - sum of x) squared, exact. ``whitened``: the centred
    point on the component, over the square root of the component's variance. ``explained``: the
    component's share of all variance. ``identity_error``: how far the covariance of the whitened fit
    points is from the identity, at most. There are as many components as the points have dimensions or
    independent directions, if fewer than asked for, so an empty table or equal points give no rows.
    Where points differ in length, those of the most frequent length are used (of equally frequent
    ones, the longest). Other columns are left out.
    """
    ship_package()
    spark = points.sparkSession
    lengths = points.groupBy(F.size("point").alias("size")).agg(F.count("*").alias("n")).where("size > 0").orderBy(F.desc("n"), F.desc("size")).first()
    if lengths is None:
        return spark.createDataFrame([], RESULT)
    size = lengths["size"]
    points = points.where(F.size("point") == size).select("vec_id", "point")
    fit = write_table(points.select("point").distinct(), new_table_path(spark, "distinct_points"))
    n = fit.count()
    sums = _added_up(fit, size, lambda x: x.sum(axis=0), "long")
    # Whole numbers are taken off first, so that little is left to round.
    whole, rest = np.array([s // n for s in sums]), np.array([s % n / n for s in sums])
    centred = lambda x: (x - whole) - rest
    trace = sum(_added_up(fit, size, lambda x: np.square(centred(x)).sum(axis=0), "double")) / n

    def covariance_times(block: np.ndarray) -> np.ndarray:
        def project(x: np.ndarray) -> np.ndarray:
            own = centred(x)
            return own.T @ (own @ block)
        return np.array(_added_up(fit, size, project, "double")).reshape(block.shape) / n

    if not trace:
        return spark.createDataFrame([], RESULT)
    values, vectors = leading_eigenvectors(covariance_times, size, min(components, n - 1))
    used = values > 1e-12 * trace
    values, vectors = values[used], vectors[:, used]
    scaled = vectors / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance_times(scaled) - np.eye(len(values))).max())

    @F.arrow_udf("array<double>")
    def coordinates(rows: pa.Array) -> pa.Array:
        found = centred(_block(rows, size)) @ scaled
        ends = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))

    exact = lambda number: number.cast("decimal(19,0)")
    apart = F.zip_with("point", F.array(*[F.lit(s) for s in sums]), lambda x, s: exact(x * F.lit(n) - s))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    rows = points.select("vec_id", deviation.alias("deviation"), F.posexplode(coordinates("point")).alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(F.array(*[F.lit(float(v / trace)) for v in values]), F.col("at") + 1).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Whitened coordinates of every embedding; a deviation too large for a 64-bit number is null."""
    return whiten(whole_numbers(table(spark, base, "embeddings"))).withColumn("deviation", F.expr("try_cast(deviation AS long)"))

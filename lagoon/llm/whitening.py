"""Whitening of embeddings from the exact characteristic polynomial of their scatter.

Entries become integers, so the scatter matrix is exact however many vectors
there are. Its characteristic polynomial is computed modulo many primes, each by
Hessenberg reduction and each on its own task, and put together by Chinese
remaindering. All its roots are real. So the signs of its coefficients, shifted
to any point, tell exactly how many roots lie above it, and bisection isolates
the largest ones to many more digits than a double holds. Inverse iteration
next to a root finds its null space, the component.

Only sums over vectors reach the driver: their number follows from the
dimension, and the work there suits some hundred dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from math import comb, gcd, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNIT = 1024  # integer steps of an entry; the offset of the integers changes no deviation, so they stay small
LIMB, LIMBS = 40, 5  # exact sums travel as signed numbers in base 2**LIMB
ROOT_BITS = 160  # the largest eigenvalue is found to so many bits
DIGITS = 90  # of the inverse iteration
EXACT = 2**53


def integers(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and integer vectors, one matrix for each length that occurs; lists must hold finite numbers."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat, starts = vectors.values.to_numpy(zero_copy_only=False).astype(float), vectors.offsets.to_numpy()[:-1]
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        whole = np.floor(UNIT * flat[starts[rows, None] + np.arange(length)])
        small = np.abs(whole).max(initial=0) < EXACT
        yield rows, whole.astype(np.int64) if small else np.array([[int(x) for x in row] for row in whole.tolist()], object)


def products(rows: np.ndarray) -> np.ndarray:
    """Exact sums of products of all columns, as Python integers."""
    most = int(np.abs(rows).max(initial=0))
    if most * most * len(rows) >= EXACT:
        return rows.astype(object).T @ rows.astype(object)
    return (rows.astype(float).T @ rows.astype(float)).astype(np.int64).astype(object)


def _finite(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has no null or non-finite entry."""
    entry = "entry is not null and not isnan(entry) and abs(entry) < double('infinity')"
    return vectors.where(f"vector is not null and size(vector) > 0 and forall(vector, entry -> {entry})")


def scatter(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, sums of their entries and exact sums of products, for the most frequent length.

    ``vectors`` has a column ``vector``. Each task adds up its own vectors.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for _, rows in integers(batch["vector"]):
                with_one = np.hstack([np.ones((len(rows), 1), rows.dtype), rows])
                totals[rows.shape[1]] = totals.get(rows.shape[1], 0) + products(with_one)
        for length, total in totals.items():
            cells = [total[i, j] for i in range(length + 1) for j in range(i + 1)]
            parts = [[cell >> LIMB * k & (1 << LIMB) - 1 for cell in cells] for k in range(LIMBS - 1)]
            parts.append([cell >> LIMB * (LIMBS - 1) for cell in cells])
            yield pa.RecordBatch.from_arrays([pa.array([length] * len(cells)), pa.array(range(len(cells))), *map(pa.array, parts)], names)

    names = ["length", "cell", *(f"part{k}" for k in range(LIMBS))]
    added = vectors.select("vector").mapInArrow(add, ", ".join(f"{name} long" for name in names))
    found = {}
    for length, cell, *parts in added.groupBy("length", "cell").agg(*(F.sum(f"part{k}") for k in range(LIMBS))).collect():
        found.setdefault(length, {})[cell] = sum(part << LIMB * k for k, part in enumerate(parts))
    if not found:
        return 0, np.zeros(0, object), np.zeros((0, 0), object)
    length = max(found, key=lambda length: (found[length][0], length))  # cell 0 counts the vectors
    whole = np.zeros((length + 1, length + 1), object)
    for cell, (i, j) in enumerate((i, j) for i in range(length + 1) for j in range(i + 1)):
        whole[i, j] = whole[j, i] = found[length][cell]
    return whole[0, 0], whole[0, 1:], whole[1:, 1:]


def primes(product: int) -> list[int]:
    """Primes below 2**31, largest first, until their product exceeds ``product``."""
    found, number, reached = [], 2**31 + 1, 1
    while reached <= product:
        number -= 2
        if all(pow(base, number - 1, number) == 1 and _strong(number, base) for base in (2, 3, 5, 7)):
            found.append(number)
            reached *= number
    return found


def _strong(number: int, base: int) -> bool:
    """Whether an odd number passes the Miller-Rabin test; with bases 2, 3, 5 and 7 it is exact in this range."""
    odd = number - 1
    while odd % 2 == 0:
        odd //= 2
    x = pow(base, odd, number)
    while odd < number - 1 and x not in (1, number - 1):
        x, odd = x * x % number, odd * 2
    return x == number - 1 or (x == 1 and odd % 2 == 1)


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Characteristic polynomial modulo a prime, highest power first, by reduction to Hessenberg form."""
    a, d = (matrix % p).astype(np.int64), len(matrix)
    for k in range(1, d - 1):
        below = np.flatnonzero(a[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        a[[k, pivot]] = a[[pivot, k]]
        a[:, [k, pivot]] = a[:, [pivot, k]]
        factor = a[k + 1 :, k - 1] * pow(int(a[k, k - 1]), -1, p) % p
        a[k + 1 :] = (a[k + 1 :] - factor[:, None] * a[k] % p) % p
        a[:, k] = (a[:, k] + (a[:, k + 1 :] * factor % p).sum(axis=1)) % p
    leading = np.zeros((d + 1, d + 1), np.int64)  # polynomials of the leading minors, lowest power first
    leading[0, 0] = 1
    for k in range(d):
        leading[k + 1, 1:] = leading[k, :-1]
        weights, below = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(a[i, k]) * below % p
            below = below * int(a[i, i - 1]) % p
        leading[k + 1] = (leading[k + 1] - (weights[:, None] * leading[: k + 1] % p).sum(axis=0)) % p
    return leading[d, ::-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact characteristic polynomial of a symmetric integer matrix without negative eigenvalues, highest power first."""
    d, trace = len(matrix), int(np.trace(matrix))
    # the k-th coefficient sums products of k eigenvalues, at most when all of them are equal
    bound = max(comb(d, k) * (trace // d + 1) ** k for k in range(d + 1))
    chosen = primes(2 * bound)
    shared = spark.sparkContext.broadcast(matrix)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch["p"].to_pylist():
                yield pa.RecordBatch.from_pydict({"p": [p], "rest": [polynomial_modulo(shared.value, p).tolist()]})

    tasks = min(len(chosen), 4 * spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in chosen], "p long").repartition(tasks).mapInArrow(reduce, "p long, rest array<long>").collect()
    whole, coefficients = prod(chosen), [0] * (d + 1)
    for p, rest in rows:
        others = whole // p
        weight = others * pow(others, -1, p)
        coefficients = [c + weight * r for c, r in zip(coefficients, rest)]
    return [c - whole if 2 * c > whole else c for c in (c % whole for c in coefficients)]


def roots_above(coefficients: list[int], point: int) -> int:
    """How many roots of a polynomial with real roots only exceed ``point``, repeated ones counted as often."""
    shifted = list(coefficients)
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += point * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], most: int) -> list[int]:
    """The largest positive roots, falling and rounded down; repeated ones come as often."""
    positive = roots_above(coefficients, 0)
    found, high = [], -coefficients[1]  # no root exceeds their sum
    for k in range(1, min(most, positive) + 1):
        low, top = 0, high
        while low < top:  # the smallest point that fewer than k roots exceed
            middle = (low + top) // 2
            low, top = (middle + 1, top) if roots_above(coefficients, middle) >= k else (low, middle)
        found.append(max(0, low - 1))
        high = low
    return found


def _solve(matrix: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Solve a nearly singular system by elimination; a zero pivot counts as a tiny one."""
    a, x, d = matrix.copy(), sides.copy(), len(matrix)
    for k in range(d):
        pivot = k + int(np.argmax([abs(v) for v in a[k:, k]]))
        a[[k, pivot]], x[[k, pivot]] = a[[pivot, k]], x[[pivot, k]]
        a[k, k] = a[k, k] or Decimal(10) ** -DIGITS
        factor = a[k + 1 :, k] / a[k, k]
        a[k + 1 :, k:] -= factor[:, None] * a[k, k:]
        x[k + 1 :] -= factor[:, None] * x[k]
    for k in range(d - 1, -1, -1):
        x[k] = (x[k] - (a[k, k + 1 :, None] * x[k + 1 :]).sum(axis=0)) / a[k, k]
    return x


def null_space(matrix: np.ndarray, root: int, size: int) -> np.ndarray:
    """Orthonormal vectors (rows) that the matrix multiplies by ``root``, by inverse iteration."""
    with localcontext() as context:
        context.prec = DIGITS
        shifted = np.array([[Decimal(int(v)) for v in row] for row in matrix - root * np.eye(len(matrix), dtype=int).astype(object)], object)
        start = np.random.default_rng(5).integers(-999, 1000, (len(matrix), size))
        space = np.array([[Decimal(int(v)) for v in row] for row in start], object)
        for _ in range(3):
            space = _solve(shifted, space)
            for j in range(size):
                for i in range(j):
                    space[:, j] -= (space[:, i] * space[:, j]).sum() * space[:, i]
                space[:, j] /= (space[:, j] ** 2).sum().sqrt()
        vectors = space.T.astype(float)
    largest = vectors[np.arange(size), np.abs(vectors).argmax(axis=1)]
    return vectors * np.sign(largest)[:, None]


@dataclass
class Whitening:
    """Fit of :func:`fit`: everything that turns a vector into whitened values."""

    n: int
    sums: np.ndarray  # of the integer entries
    components: np.ndarray  # one unit row each
    eigenvalues: np.ndarray  # variances along the components, falling
    explained: np.ndarray  # their shares of the whole variance

    def apply(self, rows: np.ndarray) -> tuple[list[int], np.ndarray]:
        """Exact squared deviations from the mean, times ``n`` squared, and whitened values of integer vectors."""
        most = self.n * int(np.abs(rows).max(initial=0)) + max(map(abs, self.sums), default=0)
        exact = object if most**2 * max(1, rows.shape[1]) >= 2**63 else np.int64
        away = self.n * rows.astype(exact) - self.sums.astype(exact)
        return (away**2).sum(axis=1).tolist(), away.astype(float) / self.n @ self.components.T / np.sqrt(self.eigenvalues)


def fit(vectors: DataFrame, most: int) -> Whitening:
    """Find up to ``most`` components of the vectors; directions without variance are none."""
    n, sums, both = scatter(vectors)
    matrix = n * both - np.outer(sums, sums)  # n * n times the covariance
    trace = int(np.trace(matrix))
    if not trace:
        return Whitening(n, sums, np.zeros((0, len(sums))), np.zeros(0), np.zeros(0))
    common = gcd(*map(int, matrix.ravel()))
    small = matrix // common
    polynomial = characteristic_polynomial(vectors.sparkSession, small)
    finer = max(0, ROOT_BITS - int(np.trace(small)).bit_length())
    roots = largest_roots([c << finer * k for k, c in enumerate(polynomial)], most)
    # equal roots share a null space; the last one may go on beyond the components asked for
    spaces = {root: null_space(small * (1 << finer), root, roots.count(root)) for root in dict.fromkeys(roots)}
    components = np.concatenate([spaces[root] for root in spaces])
    values = [root * common for root in roots]
    return Whitening(
        n, sums, components,
        np.array([value / (n * n << finer) for value in values]),
        np.array([value / (trace << finer) for value in values]),
    )


def whiten(df: DataFrame, column: str, most: int = 8) -> DataFrame:
    """Whiten the vectors of an array column: one row per vector and component.

    Adds ``component`` (from 1, by falling variance), ``n`` (vectors in the
    fit), ``deviation`` (squared distance of the integer vector to the mean,
    times ``n`` squared; exact, null if a long can't hold it), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error``, the largest entry of the whitened values' measured
    covariance less the identity. The columns of ``df`` other than ``column``
    stay, unless they have one of these names.

    Null and empty vectors and those with a null or non-finite entry are left
    out, as are vectors of another length than most. Repeated rows count as
    often. There are no more components than directions with variance, so equal
    vectors, a single one and an empty table give no rows.
    """
    added = ("component", "n", "deviation", "whitened", "explained", "identity_error")
    others = [c for c in df.columns if c != column and c not in added]
    vectors = _finite(df.select(F.struct(*others).alias("row"), F.col(column).cast("array<double>").alias("vector")))
    model = fit(vectors, most)
    k, length = len(model.eigenvalues), len(model.sums)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            for _, rows in integers(batch["vector"]):
                if rows.shape[1] == length:
                    values = np.hstack([np.ones((len(rows), 1)), model.apply(rows)[1]])
                    total += values.T @ values
        yield pa.RecordBatch.from_pydict({"cell": range((k + 1) ** 2), "total": total.ravel()})

    def measured() -> float:
        sums = vectors.select("vector").mapInArrow(spread, "cell long, total double").groupBy("cell").agg(F.sum("total")).collect()
        both = np.array([total for _, total in sorted(sums)]).reshape(k + 1, k + 1) / model.n
        return float(np.abs(both[1:, 1:] - np.outer(both[0, 1:], both[0, 1:]) - np.eye(k)).max())

    error = measured() if k else 0.0

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, rows in integers(batch["vector"]):
                if rows.shape[1] == length and k:
                    deviations, values = model.apply(rows)
                    fits = [d if d < 2**63 else None for d in deviations]
                    yield pa.RecordBatch.from_arrays(
                        [batch["row"].take(pa.array(places)), pa.array(fits, pa.int64()), pa.array(list(values), pa.list_(pa.float64()))],
                        ["row", "deviation", "values"],
                    )

    kind = vectors.schema["row"].dataType.simpleString()
    made = vectors.mapInArrow(apply, f"row {kind}, deviation long, values array<double>")
    each = made.select("row.*", "deviation", F.posexplode("values").alias("place", "whitened"))
    share = F.element_at(F.array(*map(F.lit, model.explained.tolist() or [0.0])), F.col("place") + 1)
    return each.select(
        *others, (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        share.alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings table whitened along its eight largest components."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding"), "embedding")

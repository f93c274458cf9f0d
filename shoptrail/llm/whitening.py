"""Whitening vectors by the exact characteristic polynomial of their scatter.

Entries become whole numbers, so the scatter n * sum(x x') - s s' over all rows is exact.
Its characteristic polynomial comes from residues: each task reduces the matrix to
Hessenberg form modulo many 31-bit primes at once, and Chinese remaindering joins them.
All roots are real, so Descartes' rule counts exactly how many lie above a point: sign
changes of the polynomial shifted there.  Halving isolates each root to many digits.  A
component is then found by inverse iteration in high precision, close to the null space
of the scatter minus its root.

Rows are only added up and multiplied in tasks.  What reaches one place is a square
matrix of the vectors' length, whatever the number of rows.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from decimal import Decimal, localcontext
from math import comb, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import map_batches
from shoptrail.llm.vectors import entries

SCALE, SHIFT = 64, 1_000_000
#: Products of entries below 2^20 add up exactly in a double over this many rows.
LIMB, ROWS = 20, 1 << 12
#: Larger entries are no embedding's, and their products would outgrow Spark's decimals.
LARGEST = float(1 << 34)
DIGITS = 60


@dataclass
class Whitening:
    """``length`` entries a vector; ``rows`` fitted; exact ``sums``; ``values`` and unit ``components`` by falling value."""

    length: int
    rows: int
    sums: list[int]
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray


def _whole(values: np.ndarray) -> np.ndarray:
    """floor(64 c) per entry; the constant added to every entry changes no scatter and is left out here."""
    return np.floor(values.astype(float) * SCALE).astype(np.int64)


def exact_products(x: np.ndarray) -> np.ndarray:
    """x' x in whole numbers of any size, through doubles that stay exact."""
    total = np.zeros((x.shape[1], x.shape[1]), object)
    for start in range(0, len(x), ROWS):
        rest, limbs = x[start:start + ROWS], []
        while not limbs or rest.any():
            limb = rest - (rest >> LIMB << LIMB) if np.abs(rest).max() >> LIMB else rest
            limbs.append(limb.astype(float))
            rest = (rest - limb) >> LIMB
        for i, a in enumerate(limbs):
            for j, b in enumerate(limbs):
                total += (a.T @ b).astype(np.int64).astype(object) << (LIMB * (i + j))
    return total


def _sum_cells(vectors: DataFrame, length: int, cells) -> dict[int, int]:
    """Sums over all rows of the numbers that ``cells(entries)`` gives for a batch."""
    def run(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                found = cells(entries(batch.column("vector"), length))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()),
                                              pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0))], ["cell", "value"])

    rows = map_batches(vectors.select("vector"), run, "cell int, value decimal(38,0)").groupBy("cell").agg(F.sum("value").alias("value"))
    return {r["cell"]: int(r["value"]) for r in rows.collect()}  # the square of the vectors' length


def exact_scatter(vectors: DataFrame, length: int) -> tuple[int, list[int], np.ndarray]:
    """Number of rows, sum of every entry, and n * sum(x x') - s s'."""
    upper = np.triu_indices(length)

    def cells(values):
        x = _whole(values)
        return np.concatenate([exact_products(x)[upper], x.sum(axis=0).astype(object), [len(x)]])

    found = _sum_cells(vectors, length, cells)
    at = len(upper[0])
    n, sums = found[at + length], [found[at + i] for i in range(length)]
    scatter = np.zeros((length, length), object)
    for k, (i, j) in enumerate(zip(*upper)):
        scatter[i, j] = scatter[j, i] = n * found[k] - sums[i] * sums[j]
    return n, sums, scatter


def primes_below(limit: int, product: int) -> list[int]:
    """Primes from ``limit`` down until their product exceeds ``product``."""
    small = [p for p in range(3, isqrt(limit) + 1, 2) if all(p % q for q in range(3, isqrt(p) + 1, 2))]
    found, top = [], limit
    while product > 0:
        low = top - (1 << 16)
        sieve = np.ones(1 << 16, bool)
        for p in (2, *small):
            sieve[-low % p::p] = False
        for p in (low + np.flatnonzero(sieve))[::-1].tolist():
            found.append(p)
            product //= p
            if not product:
                break
        top = low
    return found


def _inverse(x: np.ndarray, p: np.ndarray) -> np.ndarray:
    """1 / x modulo each prime, by Fermat's little theorem."""
    result, power, rest = np.ones_like(x), x % p, p - 2
    while rest.any():
        result = np.where(rest & 1, result * power % p, result)
        power, rest = power * power % p, rest >> 1
    return result


def residue_polynomials(matrices: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of det(x - A) from the constant up, for one matrix modulo each prime."""
    h, p = matrices.copy(), primes.astype(np.int64)
    count, size, _ = h.shape
    each, p1, p2 = np.arange(count), p[:, None], p[:, None, None]
    for m in range(1, size - 1):
        pivot = m + np.argmax(h[:, m:, m - 1] != 0, axis=1)
        rows, swapped = h[each, pivot].copy(), h[:, m].copy()
        h[each, pivot], h[:, m] = swapped, rows
        columns, swapped = h[each, :, pivot].copy(), h[:, :, m].copy()
        h[each, :, pivot], h[:, :, m] = swapped, columns
        factors = h[:, m + 1:, m - 1] * _inverse(h[:, m, m - 1], p)[:, None] % p1  # 0 where the column is empty
        h[:, m + 1:] = (h[:, m + 1:] - factors[:, :, None] * h[:, None, m] % p2) % p2
        for i in range(size - m - 1):  # one column at a time keeps the sum of products in 64 bits
            h[:, :, m] = (h[:, :, m] + factors[:, i, None] * h[:, :, m + 1 + i]) % p1
    polynomials = [np.zeros((count, size + 1), np.int64)]
    polynomials[0][:, 0] = 1
    for k in range(size):
        last = polynomials[k]
        new = np.roll(last, 1, axis=1) - h[:, k, k, None] * last % p1
        below = np.ones(count, np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % p
            new -= (below * h[:, i, k] % p)[:, None] * polynomials[i] % p1
        polynomials.append(new % p1)
    return polynomials[size]


def characteristic_polynomial(spark, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - A) from the constant up, for a positive semidefinite matrix of whole numbers."""
    size = len(matrix)
    trace = int(np.trace(matrix))
    # The k-th coefficient sums products of k roots: at most C(size, k) times their mean to the k.
    largest = max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    primes = primes_below(1 << 31, 2 * largest + 1)

    def run(batches):
        for batch in batches:
            some = np.array(batch.column("prime").to_pylist(), np.int64)
            for part in np.array_split(some, -(-len(some) // 16)):
                residues = np.stack([(matrix % int(p)).astype(np.int64) for p in part])
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(residue_polynomials(residues, part).tolist(), pa.list_(pa.int64()))],
                                                 ["prime", "coefficients"])

    tasks = min(len(primes), -(-len(primes) * size ** 3 // 10 ** 7))
    table = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
    rows = map_batches(table, run, "prime long, coefficients array<long>").collect()
    modulus, total = 1, [0] * (size + 1)
    for row in rows:
        p = row["prime"]
        step = pow(modulus, -1, p)
        total = [t + modulus * ((c - t) * step % p) for t, c in zip(total, row["coefficients"])]
        modulus *= p
    return [t - modulus if t > modulus // 2 else t for t in total]


def _roots_above(coefficients: list[int], point: int, bits: int) -> int:
    """How many roots exceed point / 2^bits, for a polynomial with real roots only.

    Shifts the polynomial there and counts its sign changes, which Descartes' rule makes exact.
    """
    c = [a << (bits * (len(coefficients) - 1 - k)) for k, a in enumerate(coefficients)]
    for i in range(len(c) - 1):
        for k in range(len(c) - 2, i - 1, -1):
            c[k] += point * c[k + 1]
    signs = [a > 0 for a in c if a]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _sign_at(coefficients: list[int], point: int, bits: int) -> int:
    value = 0
    for k, a in enumerate(reversed(coefficients)):
        value = value * point + (a << (bits * k))
    return (value > 0) - (value < 0)


def largest_roots(coefficients: list[int], most: int, digits: int = DIGITS) -> list[tuple[Decimal, int]]:
    """The positive roots by falling size with their multiplicity, up to ``most`` counted so; all roots must be real."""
    top = 1 << max(-coefficients[-2], 1).bit_length()  # their sum is larger than any of them
    bits, found, queue = 0, [], [(0, top, _roots_above(coefficients, 0, 0), 0)]
    exact = int(digits * 3.33) + 1
    while queue and sum(m for _, m in found) < most:
        low, high, above_low, above_high = queue.pop()
        while above_low - above_high > 1 or above_low > above_high and high - low == 1 and not bits:
            if high - low == 1:
                bits += 1
                low, high, queue = 2 * low, 2 * high, [(2 * a, 2 * b, m, k) for a, b, m, k in queue]
            if (high - low) << exact <= high:  # equal to all these digits
                break
            middle = (low + high) // 2
            above = _roots_above(coefficients, middle, bits)
            if above > above_high:
                if above_low > above:
                    queue.append((low, middle, above_low, above))
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        if above_low == above_high:
            continue
        if above_low - above_high == 1:  # a simple root: from here on the sign alone tells the side
            extra = max(0, exact + 2 - (high - low).bit_length() + 1)
            a, b, fine = low << extra, high << extra, bits + extra
            side = _sign_at(coefficients, b, fine) or 1
            while b - a > 1 and (b - a) << exact > b:
                middle = (a + b) // 2
                a, b = (a, middle) if _sign_at(coefficients, middle, fine) == side else (middle, b)
        else:
            a, b, fine = low, high, bits
        with localcontext() as context:
            context.prec = digits + 10
            found.append((Decimal(a + b) / 2 / (Decimal(2) ** fine), above_low - above_high))
    return found


def null_vectors(matrix: np.ndarray, value: Decimal, count: int, digits: int = DIGITS) -> np.ndarray:
    """``count`` unit vectors that the matrix stretches by ``value``, at right angles, by inverse iteration."""
    size = len(matrix)
    with localcontext() as context:
        context.prec = digits
        a = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        a[np.arange(size), np.arange(size)] -= value
        start = np.random.default_rng(size).integers(-99, 100, (size, count))
        x = np.array([[Decimal(int(v)) for v in row] for row in start], object)
        tiny = max(abs(value), Decimal(1)).scaleb(-digits)
        order = np.arange(size)
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(a[k:, k])))
            a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
            a[k, k] = a[k, k] or tiny
            a[k + 1:, k] = a[k + 1:, k] / a[k, k]
            a[k + 1:, k + 1:] -= np.multiply.outer(a[k + 1:, k], a[k, k + 1:])
        for _ in range(3):
            x = x[order]
            for k in range(size):
                x[k + 1:] -= np.multiply.outer(a[k + 1:, k], x[k])
            for k in range(size - 1, -1, -1):
                x[k] = x[k] / a[k, k]
                x[:k] -= np.multiply.outer(a[:k, k], x[k])
            for j in range(count):
                for i in range(j):
                    x[:, j] -= x[:, i] * (x[:, i] @ x[:, j])
                x[:, j] = x[:, j] / (x[:, j] @ x[:, j]).sqrt()
        return x.T.astype(float)


def fit_whitening(vectors: DataFrame, most: int = 32) -> Whitening:
    """The ``most`` largest components of all ``vectors`` (from ``usable_vectors`` with ``LARGEST``).

    Components without any variance are left out, so there may be fewer, or none for a
    single row or an empty table.  The value is that of the covariance (divisor n).
    """
    first = vectors.first()
    if first is None:
        return Whitening(0, 0, [], np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    length = len(first["vector"])
    n, sums, scatter = exact_scatter(vectors, length)
    trace = int(np.trace(scatter))
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), most) if trace else []

    def run(batches):
        for batch in batches:
            for number, value, count in zip(*(batch.column(i).to_pylist() for i in range(3))):
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([null_vectors(scatter, Decimal(value), count).tolist()])],
                                                 ["number", "found"])

    asked = [(i, str(value), count) for i, (value, count) in enumerate(roots)]
    found = {}
    if asked:
        table = vectors.sparkSession.createDataFrame(asked, "number int, value string, count int").repartition(len(asked), "number")
        found = {r["number"]: r["found"] for r in map_batches(table, run, "number int, found array<array<double>>").collect()}
    components = [v for i in range(len(roots)) for v in found[i]][:most]
    values = [value for value, count in roots for _ in range(count)][:most]
    return Whitening(length, n, sums, np.array([float(v / n / n) for v in values]), np.array(components).reshape(len(values), length),
                     np.array([float(v / trace) for v in values]))


def _projector(fit: Whitening):
    """A function of a batch of entries: n x - s exactly, and the whitened vectors."""
    scale = fit.components.T / np.sqrt(fit.values) / fit.rows
    small = fit.rows * (1 << 20) + max(map(abs, fit.sums), default=0) < 1 << 62

    def run(values):
        x = _whole(values)
        exact = x if small and np.abs(x).max(initial=0) < 1 << 20 else x.astype(object)
        centred = exact * fit.rows - np.array(fit.sums, exact.dtype)
        return centred, centred.astype(float) @ scale
    return run


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """The largest difference between the covariance of the whitened rows and the identity."""
    project, count = _projector(fit), len(fit.values)
    if not count:
        return 0.0

    def run(batches):
        total, rows = 0, 0
        for batch in batches:
            white = project(entries(batch.column("vector"), fit.length))[1]
            white = np.column_stack([np.ones(len(white)), white])
            total, rows = total + white.T @ white, rows + len(white)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["cell", "value"])

    cells = map_batches(vectors.select("vector"), run, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    products = np.zeros((count + 1) ** 2)
    products[[r["cell"] for r in cells]] = [r["value"] for r in cells]
    products = products.reshape(count + 1, count + 1) / fit.rows
    covariance = products[1:, 1:] - np.outer(products[0, 1:], products[0, 1:])
    return float(np.abs(covariance - np.eye(count)).max())


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """Per row its id, ``deviation`` (squared length of n x - s, exact; null beyond a long) and ``whitened`` entries."""
    project = _projector(fit)
    kind = vectors.schema["id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            centred, white = project(entries(batch.column("vector"), fit.length))
            small = centred.dtype != object and np.abs(centred).max(initial=0) < isqrt((1 << 62) // fit.length)
            squares = ((centred if small else centred.astype(object)) ** 2).sum(axis=1).tolist()
            squares = pa.array([v if v < 1 << 63 else None for v in squares], pa.int64())
            offsets = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column("id"), squares, pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))],
                                             ["id", "deviation", "whitened"])

    return map_batches(vectors.select("id", "vector"), run, f"id {kind}, deviation long, whitened array<double>")

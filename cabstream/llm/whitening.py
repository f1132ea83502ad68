"""Whitening of embeddings onto their leading principal components, by spectrum slicing.

Spark gathers integer sums over all distinct vectors, so the covariance is exact and does
not depend on how the rows are partitioned.  Its eigenvalues are then cut out of the
spectrum one by one: the signs of the pivots in a factorisation ``L D L'`` of the matrix
less a shift tell how many eigenvalues lie below the shift (in tridiagonal form, which has the
same eigenvalues and costs one step a row).  Halving an interval by these
counts isolates an eigenvalue, Rayleigh quotient iteration takes it to full precision, and
counts on both sides of the result certify its number.

The driver holds one matrix with as many rows as a vector has entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from math import copysign

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from cabstream.session import settle

# Eigenvalues below this share of the greatest count as zero: their directions hold nothing but rounding.
NOTHING = 1e-12
# Entries beyond this count as this, so that sums of squares stay exact.
LIMIT = 1e12
ADDED = {"n", "deviation", "whitened", "explained", "identity_error"}


def grid(vector: Column) -> Column:
    """A vector's entries on a grid of 1/64, as whole numbers around a million; null unless all are finite."""
    def finite(c: Column) -> Column:
        return F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))

    def place(c: Column) -> Column:
        return F.floor(F.greatest(F.least(c.cast("double"), F.lit(LIMIT)), F.lit(-LIMIT)) * 64) + F.lit(1_000_000).cast("long")

    return F.when(F.forall(vector, finite), F.transform(vector, place))


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the same eigenvalues (by reflections)."""
    rest, diagonal, side = matrix.copy(), [], []
    while len(rest) > 1:
        diagonal.append(rest[0, 0])
        mirror = rest[1:, 0].copy()
        length = copysign(np.linalg.norm(mirror), mirror[0])
        side.append(-length)
        rest = rest[1:, 1:].copy()
        if length:
            mirror[0] += length
            mirror /= np.linalg.norm(mirror)
            image = rest @ mirror
            image -= (mirror @ image) * mirror
            rest -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
    return np.array(diagonal + [rest[0, 0]]), np.array(side)


def below(diagonal: np.ndarray, side: np.ndarray, shift: float) -> int:
    """How many eigenvalues are less than ``shift``: the negative pivots of the shifted matrix."""
    pivot, negative = 1.0, 0
    for entry, square in zip(diagonal.tolist(), [0.0, *(side * side).tolist()], strict=True):
        pivot = entry - shift - square / pivot
        if abs(pivot) < 1e-290:
            pivot = -1e-290
        negative += pivot < 0
    return negative


def _iterate(matrix: np.ndarray, value: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``value``, at right angles to the vectors already ``found``."""
    unit, least = np.eye(len(matrix)), 1e-15 * np.abs(matrix).max()
    vector = np.cos(np.arange(len(matrix)) * 1.7 + len(found))
    for step in range(8):
        try:
            vector = np.linalg.solve(matrix - value * unit, vector)
        except np.linalg.LinAlgError:
            # the shift is an eigenvalue to the last digit: a step beside it gives the same direction
            vector = np.linalg.solve(matrix - (value + least) * unit, vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found.T @ (found @ vector)
        vector = vector / np.linalg.norm(vector)
        # the shift stays in place until the vector points towards the isolated eigenvalue's
        if step > 1:
            value = float(vector @ matrix @ vector)
    return value, vector


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a covariance matrix, falling, and their unit vectors as rows.

    There are fewer than ``count`` if the matrix has a lower rank.
    """
    size = len(matrix)
    values, vectors = [], np.zeros((0, size))
    top = float(np.abs(matrix).sum(axis=1).max(initial=0))
    if not top:
        return np.array(values), vectors
    bands, margin = tridiagonal(matrix), top * 1e-14 * size
    while len(values) < min(count, size):
        # in rising order, the eigenvalue sought has this number
        number = size - len(values)
        low, high = NOTHING * top, top * 1.001
        under, upto = below(*bands, low), size
        if under >= number:
            break
        while True:
            middle = (low + high) / 2
            if under == number - 1 and upto == number or high - low <= margin:
                value, vector = _iterate(matrix, middle, vectors)
                if low - margin <= value <= high + margin and below(*bands, value - margin) < number <= below(*bands, value + margin):
                    break
                if high - low <= margin:
                    raise ArithmeticError(f"eigenvalue {len(values) + 1} could not be certified")
            # not alone yet, or the iteration went to a neighbour: come closer
            at = below(*bands, middle)
            low, under, high, upto = (middle, at, high, upto) if at < number else (low, under, middle, at)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the distinct vectors: their number, centre and leading components.

    Entries are counted from ``centre``, the whole number next to their mean; ``rest`` is what
    then remains of the sums.
    """
    n: int
    centre: np.ndarray
    rest: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def apart(self, x: np.ndarray) -> np.ndarray:
        """n times the distance of each entry from its mean, exactly."""
        x = x - self.centre
        if self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.rest), default=0) >= 1 << 62:
            x = x.astype(object)
        return x * self.n - self.rest.astype(x.dtype)

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (self.apart(x).astype(float) / self.n) @ (self.vectors / np.sqrt(self.values)[:, None]).T


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _summed(vectors: DataFrame, part, kind: str) -> list:
    """The sum over all vectors of an array that ``part`` makes from each batch, cell by cell."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                more = part(_rows(batch)).ravel()
                total = more if total is None else total + more
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(len(total))), "part": pa.array(total) if kind == "double" else pa.array([Decimal(int(x)) for x in total], pa.decimal128(38))})

    sums = vectors.select("x").mapInArrow(cells, f"cell long, part {kind}").groupBy("cell").agg(F.sum("part").cast(kind).alias("total"))
    found = [r.total for r in sums.orderBy("cell").collect()]
    return found if kind == "double" else [int(x) for x in found]


def _products(x: np.ndarray) -> np.ndarray:
    """Sums of the products of all pairs of entries, exactly."""
    greatest = int(np.abs(x).max(initial=0)) ** 2 * len(x)
    x = x.astype(float) if greatest < 1 << 53 else x.astype(object)
    return (x.T @ x).astype(object)


def fit(vectors: DataFrame, components: int = 16) -> Whitening:
    """Learn the whitening from distinct vectors ``x`` of whole numbers, all of one length."""
    n = vectors.count()
    centre = np.array([round(total / n) for total in _summed(vectors, lambda x: x.sum(axis=0).astype(object), "decimal(38,0)")], np.int64)
    rest = np.array(_summed(vectors, lambda x: (x - centre).sum(axis=0).astype(object), "decimal(38,0)"), object)
    products = np.array(_summed(vectors, lambda x: _products(x - centre), "decimal(38,0)"), object).reshape(len(centre), len(centre))
    covariance = ((products * n - np.outer(rest, rest)) / (n * n or 1)).astype(float)
    values, axes = leading_components(covariance, components)
    return Whitening(n, centre, rest, values, axes, float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity."""
    def products(x: np.ndarray) -> np.ndarray:
        white = model.apply(x)
        return white.T @ white

    found = np.array(_summed(vectors, products, "double")).reshape(len(model.values), len(model.values)) / model.n
    return float(np.abs(found - np.eye(len(found))).max(initial=0))


def whiten(rows: DataFrame, vector: str = "embedding", components: int = 16) -> DataFrame:
    """Every row whose vector is whole, with its whitened entries on the leading components.

    A vector is dropped if it is null or empty, or has a null or an entry that is not finite.
    All must have one length; those of another than the commonest (the greater of two equally
    common ones) are dropped too.  Repeated vectors count once in the fit.

    The vector gives way to these columns, which also replace others of the same name: ``n``
    (distinct vectors), ``deviation`` (the sum of the squares of n times each entry's distance
    from its mean; null beyond the range of a long), ``whitened``, and for all rows alike
    ``explained`` (each component's share of the variance) and ``identity_error``.  Vectors
    that don't differ have no components: their lists are empty.
    """
    row = F.struct(*[c for c in rows.columns if c not in ADDED | {vector}])
    placed = rows.select(row.alias("row"), grid(F.col(vector)).alias("x")).where(F.size("x") > 0)
    distinct = settle(placed.select("x").distinct())
    length = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = length["length"] if length else 0
    distinct = distinct.where(F.size("x") == length)
    model = fit(distinct, components)
    error = identity_error(distinct, model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _rows(batch)
                apart = model.apart(x)
                if len(apart.T) * int(np.abs(apart).max()) ** 2 >= 1 << 63:
                    apart = apart.astype(object)
                squares = [s if s < 1 << 63 else None for s in (apart * apart).sum(axis=1).tolist()]
                yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(squares, pa.int64()), pa.array(list(model.apply(x)), pa.list_(pa.float64()))], ["row", "deviation", "whitened"])

    schema = StructType([placed.schema["row"]]).add("deviation", "long").add("whitened", ArrayType(DoubleType()))
    found = placed.where(F.size("x") == length).mapInArrow(apply, schema)
    return found.select("row.*", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                        F.array(*map(F.lit, (model.values / (model.trace or 1)).tolist())).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))

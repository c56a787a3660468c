"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The covariance matrix is never formed. A block of directions is multiplied by
it in passes over the stored vectors: each task returns one small matrix, and
Spark adds them up. A polynomial in the covariance damps all but the leading
directions; orthogonalisation and a small eigenproblem in the block (the
Rayleigh-Ritz step) then give the components. Both repeat until the residual of
every component shows that it is an eigenvector to double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swellgrade.sources.sinks import keep

COMPONENTS = 32
# Vectors are put on a grid of 1/64 and shifted, so that their sums are exact.
GRID, SHIFT = 64, 1_000_000
# Larger entries can't be summed exactly; such vectors count as not finite.
MOST_ON_GRID = 2.0**40
# Residual, relative to the first eigenvalue, that certifies a component.
TOLERANCE = 5e-13
MOST_ROUNDS = 60

RESULT = "vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"


class Components(NamedTuple):
    """Eigenvectors (columns) and eigenvalues of a covariance, by falling eigenvalue."""

    vectors: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float


def _matrix(packed: pa.Array, dims: int) -> np.ndarray:
    """The vectors of a batch as rows, without copying them."""
    return np.frombuffer(packed.buffers()[2] or b"", dtype="int64", count=dims * (len(packed) + packed.offset)).reshape(-1, dims)[packed.offset :]


def on_grid(vectors: DataFrame) -> tuple[DataFrame, int]:
    """(vec_id, x) of the usable rows of `vectors` (vec_id, embedding), stored; and their number of dimensions.

    x = floor(64 * entry) + 1000000 as packed 64-bit integers. Left out are
    null vectors, those with null or non-finite entries, empty ones, and those
    whose length is not the most frequent one (the longest if that is a tie).
    """
    id_type = vectors.schema["vec_id"].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["embedding"]
            sizes = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype("int64")
            entries = lists.flatten().to_numpy(zero_copy_only=False).astype("float64")
            with np.errstate(over="ignore", invalid="ignore"):
                good = np.abs(entries * GRID) < MOST_ON_GRID  # not so for nulls and NaN
            bad = np.zeros(len(sizes), dtype=bool)
            bad[np.repeat(np.arange(len(sizes)), sizes)[~good]] = True
            values = np.floor(np.where(good, entries, 0) * GRID).astype("int64") + SHIFT
            ends = np.cumsum(sizes)
            usable = np.flatnonzero(~bad & (sizes > 0))
            packed = [values[ends[i] - sizes[i] : ends[i]].tobytes() for i in usable]
            yield pa.RecordBatch.from_arrays([batch["vec_id"].take(pa.array(usable)), pa.array(packed, pa.binary())], names=["vec_id", "x"])

    grid = keep(vectors.select("vec_id", "embedding").mapInArrow(pack, f"vec_id {id_type.simpleString()}, x binary"), "grid-vectors")
    size = F.octet_length("x")
    common = grid.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return (grid, 0) if common is None else (grid.where(size == common["size"]), common["size"] // 8)


def exact_sums(grid: DataFrame, dims: int) -> tuple[int, list[int]]:
    """The number of vectors and their exact sum in each dimension."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = [batch.num_rows, *_matrix(batch["x"], dims).sum(axis=0)]
            yield pa.RecordBatch.from_arrays([pa.array(range(-1, dims), pa.int32()), pa.array(totals, pa.int64())], names=["place", "total"])

    totals = grid.select("x").mapInArrow(add_up, "place int, total long").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")))
    found = {place: int(total) for place, total in totals.collect()}  # one row a dimension
    return found.get(-1, 0), [found.get(place, 0) for place in range(dims)]


class Centre:
    """The mean of the vectors, split into whole numbers and a rest, so that centring loses no digits."""

    def __init__(self, n: int, sums: list[int]):
        self.n = n
        self.whole = np.array([total // n for total in sums], dtype="int64")
        self.left = np.array([total % n for total in sums], dtype="int64")

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.left / self.n

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum over the dimensions of (n * x - sum)**2, exact; None where 64 bits can't hold it."""
        off = x - self.whole
        if self.n * float(np.abs(off).max(initial=0) + 1) * np.sqrt(x.shape[1]) < 2.0**31:
            return ((self.n * off - self.left) ** 2).sum(axis=1).tolist()
        exact = ((self.n * off.astype(object) - self.left) ** 2).sum(axis=1)
        return [value if value < 1 << 63 else None for value in exact]


def times_covariance(grid: DataFrame, centre: Centre, block: np.ndarray) -> tuple[np.ndarray, float]:
    """The covariance times `block`, and the covariance's trace, in one pass over the vectors."""
    dims, width = block.shape
    columns = [f"c{k}" for k in range(width)]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product, squares = np.zeros(block.shape), np.zeros(dims)
        for batch in batches:
            x = centre.centred(_matrix(batch["x"], dims))
            product += x.T @ (x @ block)
            squares += np.einsum("ij,ij->j", x, x)
        yield pa.RecordBatch.from_arrays([pa.array(range(dims), pa.int32()), *map(pa.array, product.T), pa.array(squares)], names=["place", *columns, "squares"])

    schema = ", ".join(["place int", *(f"{name} double" for name in (*columns, "squares"))])
    parts = grid.select("x").mapInArrow(multiply, schema)
    rows = parts.groupBy("place").agg(*[F.sum(name) for name in (*columns, "squares")]).orderBy("place").collect()  # one row a dimension
    total = np.array([row[1:] for row in rows]) / centre.n
    return total[:, :width], float(total[:, width].sum())


def leading_components(grid: DataFrame, centre: Centre, components: int = COMPONENTS, seed: int = 1) -> Components:
    """The leading eigenvectors of the covariance, each certified by its residual.

    The block has three quarters more directions than there are components, so
    the part of the spectrum to damp ends well below the last component. Fewer
    components come back where the vectors span fewer dimensions.
    """
    dims = len(centre.whole)
    width = min(dims, components + max(8, components * 3 // 4))
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, width)))[0]
    image, trace = times_covariance(grid, centre, block)
    best = lowest = np.inf
    for _ in range(MOST_ROUNDS):
        # Rayleigh-Ritz: the block's own eigenvectors, and their image without another pass.
        within = block.T @ image
        values, turn = np.linalg.eigh((within + within.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        wanted = min(components, int((values > 1e-12 * max(trace, 0.0)).sum()))
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max(initial=0) / (values[0] or 1)
        # Certified, or as exact as sums of doubles allow.
        if residual <= TOLERANCE or residual <= 1e-11 and residual > best / 2:
            break
        best, lowest = min(best, residual), min(lowest, values[-1])
        # The unwanted eigenvalues end at the block's last one, and start somewhat below the lowest seen so far.
        start = max(0.0, lowest - (values[wanted - 1] - lowest) / 4)
        block = _damp(grid, centre, block, image, values, wanted, (min(start, 0.98 * values[-1]), values[-1]), residual)
        image, _ = times_covariance(grid, centre, block)
    else:
        raise ArithmeticError(f"components not certified after {MOST_ROUNDS} rounds: residual {residual:.1e}")
    vectors, values = block[:, :wanted], values[:wanted]
    scaled = (vectors.T @ image[:, :wanted]) / np.sqrt(np.outer(values, values))
    return Components(vectors, values, trace, float(np.abs(scaled - np.eye(wanted)).max(initial=0)))


def _damp(
    grid: DataFrame, centre: Centre, block: np.ndarray, image: np.ndarray, values: np.ndarray, wanted: int, unwanted: tuple[float, float], residual: float
) -> np.ndarray:
    """Apply a Chebyshev polynomial that is small on the unwanted interval, then orthogonalise.

    The degree is what the last component still needs, but not so high that
    the first ones drown it in rounding errors.
    """
    half = max(unwanted[1] - unwanted[0], 1e-12 * values[0]) / 2
    middle = sum(unwanted) / 2
    growth = lambda value: np.arccosh(max(1.0, (value - middle) / half))
    needed = np.log(residual / TOLERANCE) / max(growth(values[wanted - 1]), 1e-3) + 1
    safe = np.log(1e6 / min(1.0, residual * 1e2)) / max(growth(values[0]) - growth(values[wanted - 1]), 1e-3)
    degree = int(np.clip(min(needed, safe), 1, 24))
    first = scale = half / (values[0] - middle)
    before, block = block, (image - middle * block) * (first / half)
    for _ in range(degree - 1):
        after = 1 / (2 / first - scale)
        image, _ = times_covariance(grid, centre, block)
        before, block = block, 2 * after / half * (image - middle * block) - scale * after * before
        scale = after
    return np.linalg.qr(block)[0]


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector of `vectors` (vec_id, embedding) and component.

    The whitened values have mean 0, variance 1 and no correlation over all
    usable vectors (see `on_grid` for the rows left out). Repeated rows count
    as often as they occur. Components without variance are left out, so equal
    vectors, a single one or an empty table give no rows. `deviation` is null
    where 64 bits can't hold it.
    """
    spark = vectors.sparkSession
    schema = RESULT.format(id_type=vectors.schema["vec_id"].dataType.simpleString())
    grid, dims = on_grid(vectors)
    n, sums = exact_sums(grid, dims)
    if not n:
        return spark.createDataFrame([], schema)
    centre = Centre(n, sums)
    found = leading_components(grid, centre, components)
    count = len(found.values)
    project = found.vectors / np.sqrt(found.values)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], dims)
            each = pa.array(np.repeat(np.arange(len(x)), count))
            size = len(x) * count
            columns = [
                batch["vec_id"].take(each),
                pa.array(np.tile(np.arange(1, count + 1, dtype="int32"), len(x))),
                pa.array(np.full(size, n)),
                pa.array(centre.deviations(x), pa.int64()).take(each),
                pa.array((centre.centred(x) @ project).ravel()),
                pa.array(np.tile(found.values / found.trace, len(x)) if count else np.zeros(0)),
                pa.array(np.full(size, found.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in RESULT.split(", ")])

    return grid.mapInArrow(rows, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading whitened components of every embedding."""
    return whitened(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding"))

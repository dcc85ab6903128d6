"""Whiten vectors: centre them, turn them to their principal directions and scale each to variance 1.

Spark sums the covariance matrix over all rows. Its eigenvectors are first found in single
precision and then corrected by the matrix multiplications of Ogita and Aishima in double
precision. Eigenvalues too close to tell apart at that point are solved among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scaled entries end here, far beyond those of any embedding, so that no sum overflows.
FARTHEST = 2.0**40


def fixed_point(vector: str, scale: float, offset: int) -> Column:
    """A column of real vectors as whole numbers, floor(scale * entry) + offset; null if an entry is null or not finite."""

    def unusable(entry: Column) -> Column:
        return entry.isNull() | F.isnan(entry) | F.abs(entry).isin(float("inf"))

    def code(entry: Column) -> Column:
        return F.floor(F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), entry.cast("double") * scale))) + F.lit(offset).cast("long")

    return F.when(~F.exists(vector, unusable), F.transform(vector, code))


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), width)


@dataclass
class Centre:
    """How many vectors there are and the sum of each entry, both exact."""

    count: int
    sums: list[int]

    def scaled_distances(self, codes: np.ndarray) -> np.ndarray:
        """count * entry - sum, exact: as 64-bit integers where their squares fit, else as Python's."""
        farthest = np.abs(codes * float(self.count) - np.array(self.sums, float)).max(initial=1.0)
        kind = np.int64 if len(self.sums) * farthest**2 < 2.0**62 else object
        return codes.astype(kind) * self.count - np.array(self.sums, kind)

    def centred(self, codes: np.ndarray) -> np.ndarray:
        return self.scaled_distances(codes).astype(float) / self.count


def find_centre(vectors: DataFrame, width: int) -> Centre:
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = matrix(batch["vector"], width).sum(0)
            yield pa.RecordBatch.from_pydict({"place": np.arange(width), "total": sums, "rows": np.full(width, len(batch))})

    totals = vectors.select("vector").mapInArrow(add_up, "place long, total long, rows long")
    summed = totals.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("rows")).orderBy("place").collect()
    return Centre(summed[0][2] if summed else 0, [int(row[1]) for row in summed])


def product_sums(rows: DataFrame, centre: Centre | None = None) -> np.ndarray:
    """The sum over all rows of each vector times itself, after centring; added up among the executors."""
    width = len(centre.sums) if centre else None

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                values = matrix(batch["vector"], width or len(batch["vector"][0]))
                values = centre.centred(values) if centre else values
                total = values.T @ values + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    sums = rows.select("vector").mapInArrow(multiply, "sums binary").rdd.map(lambda row: np.frombuffer(row.sums))
    total = sums.treeReduce(np.add)
    return total.reshape(2 * [round(len(total) ** 0.5)])


def eigenvectors(symmetric: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors (columns) of a symmetric matrix, to double precision."""
    size = np.abs(symmetric).max(initial=0.0) or 1.0
    scaled = symmetric / size
    norm = np.linalg.norm(scaled)
    vectors = np.linalg.eigh(scaled.astype(np.float32))[1].astype(float)
    before = np.inf
    for _ in range(rounds):
        lack = np.eye(len(scaled)) - vectors.T @ vectors
        turned = vectors.T @ scaled @ vectors
        values = turned.diagonal() / (1 - lack.diagonal())
        error = 2 * (np.linalg.norm(turned - np.diag(values)) + norm * np.linalg.norm(lack))
        gaps = values - values[:, None]
        apart = np.abs(gaps) > error
        vectors = vectors + vectors @ np.where(apart, (turned + values * lack) / np.where(apart, gaps, 1), lack / 2)
        if before < 2 * error < 1e-9 * norm:
            break
        vectors, before = solve_clusters(scaled, vectors, values, error), error
    vectors = vectors + vectors @ (np.eye(len(scaled)) - vectors.T @ vectors) / 2
    values = np.einsum("ij,ij->j", vectors, scaled @ vectors)
    order = np.argsort(-values)
    return values[order] * size, vectors[:, order]


def solve_clusters(symmetric: np.ndarray, vectors: np.ndarray, values: np.ndarray, error: float) -> np.ndarray:
    """Turn the eigenvectors of each run of eigenvalues within `error` of the next one to solve the matrix among them."""
    order = np.argsort(values)
    vectors = vectors.copy()
    for run in np.split(order, np.flatnonzero(np.diff(values[order]) > error) + 1):
        if len(run) > 1:
            inside = vectors[:, run]
            small = inside.T @ symmetric @ inside
            vectors[:, run] = inside @ np.linalg.eigh((small + small.T) / 2)[1]
    return vectors


def whiten(rows: DataFrame, components: int) -> DataFrame:
    """Whiten the whole-number vectors (`vector`, see fixed_point) of `rows` along their first `components` directions.

    Returns vec_id, n (vectors in all), deviation (the exact sum of (n * entry - sum of the
    entry over all vectors)^2; null beyond 64 bits), whitened and explained (one value for
    each direction, by falling variance) and identity_error, the largest distance of the
    whitened values' covariance from the identity. The sign of a direction is arbitrary but
    the same for all rows.

    Null vectors are left out, as are those of another length than most (of the longer, if
    equally many). Repeated rows count each. Directions without variance are left out, so a
    table of equal vectors gets empty lists. An empty table stays empty. Other columns are ignored.
    """
    usable = rows.where("vector is not null").select("vec_id", "vector")
    lengths = usable.groupBy(F.size("vector").alias("width")).count()
    width = (lengths.orderBy(F.desc("count"), F.desc("width")).first() or [0])[0]
    usable = usable.where(F.size("vector") == width)
    centre = find_centre(usable, width)
    covariance = product_sums(usable, centre) / centre.count if centre.count else np.zeros((0, 0))
    values, vectors = eigenvectors(covariance) if width else (np.zeros(0), covariance)
    trace = covariance.trace()
    kept = min(components, int((values > trace * len(values) * np.finfo(float).eps).sum()))
    turn = vectors[:, :kept] / np.sqrt(values[:kept])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = matrix(batch["vector"], width)
            squares = (centre.scaled_distances(codes) ** 2).sum(1).tolist() if width else [0] * len(batch)
            deviation = pa.array([s if s < 2**63 else None for s in squares], pa.int64())
            ends = pa.array(np.arange(len(batch) + 1) * kept, pa.int32())
            whitened = pa.ListArray.from_arrays(ends, pa.array((centre.centred(codes) @ turn).ravel()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], deviation, whitened], ["vec_id", "deviation", "vector"])

    key = dict(usable.dtypes)["vec_id"]
    if not kept:
        return usable.select("vec_id", *(F.lit(None).cast(t).alias(c) for c, t in (("n", "long"), ("deviation", "long"))), *(F.array().cast("array<double>").alias(c) for c in ("whitened", "explained")), F.lit(None).cast("double").alias("identity_error"))
    whitened = usable.mapInArrow(project, f"vec_id {key}, deviation long, vector array<double>")
    error = np.abs(product_sums(whitened) / centre.count - np.eye(kept)).max()
    explained = F.array(*(F.lit(float(v / trace)) for v in values[:kept]))
    return whitened.select("vec_id", F.lit(centre.count).cast("long").alias("n"), "deviation", F.col("vector").alias("whitened"), explained.alias("explained"), F.lit(float(error)).alias("identity_error"))

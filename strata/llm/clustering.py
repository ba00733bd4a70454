"""Groups vectors around centroids, exactly and in whole numbers.

Every round assigns each vector to its nearest centroid and moves each centroid
to the middle of its vectors. A vector remembers its nearest and second nearest
centroid with a bound on either distance, so that most need no look at any
centroid once the centroids move little. For the others the search starts from
the closer of the two and goes through that centroid's neighbours, nearest
first. It ends at the first neighbour too far away to matter, and that limit
shrinks with every closer centroid found. Bounds are rounded outwards; what
passes them is compared by exact squared distances.

Only centroids, and sums per centroid, reach Spark's driver.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from strata.session import scratch_dir

#: Longest vector, in whole units, whose squared distances fit 64 bits.
LONGEST = 2.0**30
_OUTWARDS = 1e-9
_STATE = "nearest int, second int, upper double, lower double"


@dataclass(frozen=True)
class Centroids:
    """Places of the centroids, and how far each has moved since last time."""

    places: np.ndarray
    moves: np.ndarray

    def moved(self, sums: dict[int, tuple[int, list[int]]]) -> "Centroids":
        """Each centroid at the rounded down mean of its vectors (``sums``:
        number of vectors and sum of each component); empty ones stay."""
        places = self.places.copy()
        for cluster, (count, totals) in sums.items():
            places[cluster] = [total // count for total in totals]
        return Centroids(places, np.sqrt(squared(places, self.places).astype(float)))


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row of ``x`` from that of ``y``."""
    apart = x - y
    return np.einsum("ij,ij->i", apart, apart)


def nearest_two(x: np.ndarray, places: np.ndarray, nearest: np.ndarray, second: np.ndarray, near: np.ndarray):
    """The two nearest centroids of each vector with their squared distances.

    ``nearest`` and ``second`` are remembered guesses and ``near`` the squared
    distance of the first. Equal distances go to the smaller number.
    """
    far = np.iinfo(np.int64).max
    gaps = np.sqrt(np.stack([squared(places, np.broadcast_to(p, places.shape)) for p in places]).astype(float))
    order = np.argsort(gaps, axis=1, kind="stable")
    other = np.where(second == nearest, far, squared(x, places[second]))
    swap = (other < near) | ((other == near) & (second < nearest))
    first, rival = np.where(swap, second, nearest), np.where(swap, nearest, second)
    best, next_best = np.where(swap, other, near), np.where(swap, near, other)
    start, known, reach = first.copy(), rival.copy(), np.sqrt(best.astype(float))
    rows = np.arange(len(x))
    for step in range(len(places)):
        neighbour = order[start[rows], step]
        gap = gaps[start[rows], neighbour]
        within = gap <= (reach[rows] + np.sqrt(next_best[rows].astype(float))) * (1 + _OUTWARDS)
        rows, neighbour = rows[within], neighbour[within]
        if not len(rows):
            break
        new = (neighbour != start[rows]) & ((neighbour != known[rows]) | (nearest[rows] == second[rows]))
        at, found = rows[new], neighbour[new]
        apart = squared(x[at], places[found])
        ahead = (apart < best[at]) | ((apart == best[at]) & (found < first[at]))
        behind = ~ahead & ((apart < next_best[at]) | ((apart == next_best[at]) & (found < rival[at])))
        won, placed = at[ahead], at[behind]
        next_best[won], rival[won] = best[won], first[won]
        best[won], first[won] = apart[ahead], found[ahead]
        next_best[placed], rival[placed] = apart[behind], found[behind]
    return first, rival, best, next_best


def assigned(x: np.ndarray, centroids: Centroids, nearest, second, upper, lower):
    """Assignment of each vector after the centroids have moved."""
    places, moves = centroids.places, centroids.moves
    furthest = np.sort(moves)[::-1]
    top = int(np.argmax(moves))
    others = np.where(nearest == top, furthest[1] if len(moves) > 1 else 0.0, furthest[0])
    upper, lower = upper + moves[nearest] * (1 + _OUTWARDS), lower - others * (1 + _OUTWARDS)
    open_ = np.flatnonzero(~(upper < lower))
    near = squared(x[open_], places[nearest[open_]])
    upper[open_] = np.sqrt(near.astype(float)) * (1 + _OUTWARDS)
    unsure = ~(upper[open_] < lower[open_])
    open_, near = open_[unsure], near[unsure]
    if len(open_):
        first, rival, best, next_best = nearest_two(x[open_], places, nearest[open_], second[open_], near)
        nearest[open_], second[open_] = first, rival
        upper[open_] = np.sqrt(best.astype(float)) * (1 + _OUTWARDS)
        alone = next_best == np.iinfo(np.int64).max
        lower[open_] = np.where(alone, np.inf, np.sqrt(next_best.astype(float)) * (1 - _OUTWARDS))
    return nearest, second, upper, lower


def _matrix(values: pa.Array) -> np.ndarray:
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(len(values), -1)


def _assignment(centroids: Centroids) -> Column:
    """The assignment of column ``values``, given the earlier one."""

    def run(values: pa.Array, nearest: pa.Array, second: pa.Array, upper: pa.Array, lower: pa.Array) -> pa.Array:
        if not len(values):
            return pa.array([], type=pa.struct([("nearest", pa.int32()), ("second", pa.int32()), ("upper", pa.float64()), ("lower", pa.float64())]))
        state = [np.array(column.to_numpy(zero_copy_only=False)) for column in (nearest, second, upper, lower)]
        result = assigned(_matrix(values), centroids, *state)
        kinds = (pa.int32(), pa.int32(), pa.float64(), pa.float64())
        return pa.StructArray.from_arrays(
            [pa.array(column, type=kind) for column, kind in zip(result, kinds)], names=["nearest", "second", "upper", "lower"]
        )

    return arrow_udf(run, _STATE)("values", "nearest", "second", "upper", "lower")


def _distance(centroids: Centroids) -> Column:
    def run(values: pa.Array, nearest: pa.Array) -> pa.Array:
        if not len(values):
            return pa.array([], type=pa.int64())
        return pa.array(squared(_matrix(values), centroids.places[nearest.to_numpy(zero_copy_only=False)]))

    return arrow_udf(run, "long")("values", "nearest")


def whole_vectors(vectors: DataFrame, vector_id: str, vector: str, components: int, scale: int) -> DataFrame:
    """``id`` and ``values``, each component times ``scale`` rounded down.

    Left out are vectors that are null, have another number of components, a
    null, NaN or infinite one, or are so long that distances pass 64 bits.
    """
    wide = F.transform(vector, lambda x: x.cast("double") * scale)
    length = F.aggregate("wide", F.lit(0.0), lambda total, x: total + x * x)  # null or NaN if any component is
    kept = vectors.select(F.col(vector_id).alias("id"), wide.alias("wide")).filter(F.size("wide") == components)
    kept = kept.filter((length <= LONGEST * LONGEST) & ~F.isnan(length))
    return kept.select("id", F.transform("wide", lambda x: F.floor(x).cast("int")).alias("values"))


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    components: int = 64,
    scale: int = 64,
    seed: int = 1,
    vector_id: str = "vec_id",
    vector: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Assigns vectors to ``clusters`` centroids after ``rounds`` moves.

    Returns one row per usable vector (see :func:`whole_vectors`; repeated rows
    count each): its id, ``cluster`` and the squared ``distance`` from the
    centroid, both in whole units. With them come the centroids' places. They
    start as the vectors whose ``seed:id`` has the smallest SHA-256, null ids
    last. With fewer vectors there are fewer centroids, with none no rows.
    """
    spark = vectors.sparkSession
    folder = scratch_dir(spark, "clusters")
    kept = whole_vectors(vectors, vector_id, vector, components, scale)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(drawn.asc_nulls_last(), "values").limit(clusters).collect()
    places = np.array([row["values"] for row in first], dtype=np.int64).reshape(len(first), components)
    centroids = Centroids(places, np.zeros(len(places)))
    state = kept.select(
        "id", "values", F.lit(0).alias("nearest"), F.lit(min(1, max(len(places) - 1, 0))).alias("second"),
        F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"),
    )
    if not len(places):
        return state.select(F.col("id").alias(vector_id), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), places
    for turn in range(rounds):
        state.select("id", "values", _assignment(centroids).alias("s")).select("id", "values", "s.*").write.parquet(f"{folder}/{turn}")
        state = spark.read.parquet(f"{folder}/{turn}")
        totals = [F.sum(F.col("values")[i].cast("long")) for i in range(components)]
        sums = state.groupBy("nearest").agg(F.count("*"), *totals).collect()
        centroids = centroids.moved({row[0]: (row[1], list(row[2:])) for row in sums})
    last = state.select("id", "values", _assignment(centroids)["nearest"].alias("nearest"))
    result = last.select(F.col("id").alias(vector_id), F.col("nearest").alias("cluster"), _distance(centroids).alias("distance"))
    return result, centroids.places


def with_inertia(clustered: DataFrame, places: np.ndarray) -> DataFrame:
    """Adds the sum of distances in each vector's cluster and in all (null if
    past 64 bits), and a digest of the cluster's centroid."""
    folder = scratch_dir(clustered.sparkSession, "clustered")
    clustered.write.parquet(folder)
    clustered = clustered.sparkSession.read.parquet(folder)
    digests = [(i, hashlib.sha256(",".join(map(str, place.tolist())).encode()).hexdigest()) for i, place in enumerate(places)]
    centroids = clustered.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    sums = clustered.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("within"))
    everything = F.sum("within").over(Window.partitionBy())  # over one row per centroid
    sums = sums.select("cluster", F.col("within").try_cast("long").alias("cluster_inertia"), everything.try_cast("long").alias("inertia"))
    return clustered.join(F.broadcast(sums.join(centroids, "cluster")), "cluster")

"""Centroid clustering of embedding vectors with a vantage-point tree over the centroids.

Vectors are turned into integers, so distances and centroids are exact and every run gives the same clusters. In each
round the tree is built anew from the centroids and broadcast. A vector visits the tree's nodes in the order of
the least distance that they may hold, and stops when no node left can hold a centroid as near as the best so far.
Many vectors are searched at once, each in its own order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.batches import stored
from kpiloom.sources.tables import read_table

DIMENSIONS, CLUSTERS, ROUNDS, SCALE = 64, 40, 5, 256
#: Integer components stay below this size, so that squared distances fit into 64 bits.
LARGEST = 1 << 27
#: Below this size floating-point sums of squares are exact too, and faster.
EXACT_FLOAT = 1 << 22
#: Centroids in a leaf at most, and vectors searched at once.
LEAF, AT_ONCE = 6, 4096


@dataclass(frozen=True)
class Node:
    """A leaf with some centroids, or a vantage point that parts the others by their distance from it.

    Each child is (its node, the least, the largest distance of its centroids from the vantage point).
    """

    centroids: np.ndarray
    children: tuple[tuple[int, float, float], ...] = ()


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Exact squared distances between integer points and centres, as 64-bit integers."""
    if max(np.abs(points).max(initial=0), np.abs(centers).max(initial=0)) < EXACT_FLOAT:
        a, b = points.astype(np.float64), centers.astype(np.float64)
        return ((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)).astype(np.int64)
    return np.stack([((points - center) ** 2).sum(1) for center in centers], 1)


def vantage_tree(centers: np.ndarray) -> list[Node]:
    """The tree's nodes; the first is the root. A vantage point is the centroid farthest from the first one of its node."""
    nodes: list[Node | None] = []

    def grown(members: np.ndarray) -> int:
        at = len(nodes)
        nodes.append(None)
        if len(members) <= LEAF:
            nodes[at] = Node(members)
            return at
        vantage = members[squared_distances(centers[members], centers[members[:1]])[:, 0].argmax()]
        others = members[members != vantage]
        far = np.sqrt(squared_distances(centers[others], centers[[vantage]])[:, 0].astype(np.float64))
        order = np.argsort(far, kind="stable")
        halves = np.array_split(order, 2)
        nodes[at] = Node(np.array([vantage]), tuple((grown(np.sort(others[half])), float(far[half].min()), float(far[half].max())) for half in halves))
        return at

    grown(np.arange(len(centers)))
    return nodes


def nearest(points: np.ndarray, centers: np.ndarray, nodes: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point (ties: the smaller number) and the squared distance to it."""
    best = np.full(len(points), np.iinfo(np.int64).max)
    number = np.zeros(len(points), np.int64)
    bounds = np.full((len(points), len(nodes)), np.inf)  # least distance in each node that waits for a visit
    bounds[:, 0] = 0
    searching = np.arange(len(points))
    while len(searching):
        visited = bounds[searching].argmin(1)
        for place in np.unique(visited):
            rows, node = searching[visited == place], nodes[place]
            distance = squared_distances(points[rows], centers[node.centroids])
            least, choice = distance.min(1), node.centroids[distance.argmin(1)]
            closer = (least < best[rows]) | ((least == best[rows]) & (choice < number[rows]))
            best[rows[closer]], number[rows[closer]] = least[closer], choice[closer]
            own = np.sqrt(distance[:, 0].astype(np.float64))
            for child, low, high in node.children:
                bounds[rows, child] = np.maximum(bounds[rows, place], np.maximum(low - own, own - high))
            bounds[rows, place] = np.inf
        # A node that may hold a centroid exactly as near is still visited: its number may be smaller. The slack covers rounding.
        reach = np.sqrt(best[searching].astype(np.float64)) * (1 + 1e-9) + 1e-6
        searching = searching[bounds[searching].min(1) <= reach]
    return number, best


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and point: the components times 256, rounded down, of vectors with 64 finite components.

    Vectors with another length, with null, infinite or undefined components, or with one of 524,288 or more in size are left out.
    """
    scaled = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")))
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST // SCALE, F.lit(False)))
    return vectors.where((F.size("embedding") == DIMENSIONS) & sound).select("vec_id", scaled.cast("array<int>").alias("point"))


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, AT_ONCE):
            part = batch.slice(at, AT_ONCE)
            yield part, part.column("point").flatten().to_numpy(zero_copy_only=False).reshape(-1, DIMENSIONS).astype(np.int64)


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest hashes of seed and vec_id; fewer vectors than ``clusters`` give as many centroids as there are."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([row["point"] for row in vectors.orderBy(key, "point").limit(clusters).collect()], np.int64).reshape(-1, DIMENSIONS)


def moved_centroids(vectors: DataFrame, centers: np.ndarray) -> np.ndarray:
    """One round: each centroid with vectors becomes their mean, rounded down; the others stay."""
    shared = vectors.sparkSession.sparkContext.broadcast((centers, vantage_tree(centers)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((len(centers), DIMENSIONS), np.int64), np.zeros(len(centers), np.int64)
        for _, points in _points(batches):
            number, _ = nearest(points, *shared.value)
            np.add.at(totals, number, points)
            counts += np.bincount(number, minlength=len(centers))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(totals[used].tolist(), pa.list_(pa.int64()))], names=["cluster", "n", "totals"])

    partial = vectors.select("point").mapInArrow(run, "cluster long, n long, totals array<long>")
    total = [F.sum(F.col("totals")[i].cast("decimal(38,0)")) for i in range(DIMENSIONS)]
    moved = centers.copy()
    for row in partial.groupBy("cluster").agg(F.sum("n"), *total).collect():  # a row a cluster
        moved[row[0]] = [int(value) // row[1] for value in row[2:]]
    shared.unpersist()
    return moved


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2) -> DataFrame:
    """Assigns every usable vector (see ``integer_vectors``) to one of ``clusters`` centroids after ``rounds`` rounds.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (distance summed over the cluster and over all) and
    centroid_sha256. Each row is a vector of its own, whether or not its vec_id or its components come again. No usable vector: no rows.
    """
    points = stored(integer_vectors(vectors), "centroid-clustering")
    centers = first_centroids(points, clusters, seed)
    for _ in range(rounds if len(centers) else 0):
        centers = moved_centroids(points, centers)
    shared = points.sparkSession.sparkContext.broadcast((centers, vantage_tree(centers)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _points(batches):
            number, distance = nearest(rows, *shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    vec_id = points.schema["vec_id"].dataType.simpleString()
    assigned = stored(points.mapInArrow(run, f"vec_id {vec_id}, cluster int, distance long"), "centroid-clustering")
    inertia = {row[0]: int(row[1]) for row in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    total = sum(inertia.values())
    marks = [hashlib.sha256(",".join(map(str, center)).encode()).hexdigest() for center in centers.tolist()]
    known = [(number, inertia.get(number, 0), total, mark) for number, mark in enumerate(marks)]
    of_cluster = points.sparkSession.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(of_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding vector."""
    return clustered(read_table(spark, sf_dir, "embeddings"))

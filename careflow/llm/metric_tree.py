"""Exact search for the vectors with the highest inner products, through an M-tree.

The tree's root holds a bounded sample of vectors as routing objects. Below it
are pages of vectors that lie close together, each with a routing object of its
own, its covering radius and its distance from the parent; in a page every
vector has its distance from the routing object. The triangle inequality then
rules out pages and parts of pages without computing their distances.

Vectors get one more component that lifts all of them onto one sphere. There,
the nearest vectors are those with the highest inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.llm.running import running_totals
from careflow.llm.storage import stored
from careflow.session import partitions_for, ship_package

# Routing objects of the root: the most vectors that the driver holds of the searched table.
ROUTES = 256
PAGE = 512
# Queries searched for in one pass over the tree; a pass holds these and no more in every task.
BLOCK = 16_384
# Pages of the first pass; each later one visits as many as all before it.
FIRST_PAGES = 64

PAGES_SCHEMA = """route int, turn double, parent_distance double, radius double, center int,
    ids array<bigint>, distances array<double>, vectors array<int>"""
FOUND_SCHEMA = "query long, vec_id long, score long"


def whole_vector(vector: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; NULL if one is NULL or not finite, or the length passes 31 bits."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    square = F.aggregate(scaled, F.lit(0.0), lambda total, x: total + x * x)
    return F.when(square < 2.0**61, F.transform(scaled, lambda x: F.floor(x).cast("int")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of ``width``, short ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class Sphere:
    """Distances between whole-number vectors lifted onto a sphere; queries lie in the plane below it."""

    def __init__(self, longest: int):
        self.longest = longest
        # Rounding errors of a distance stay far below this.
        self.slack = 1e-6 * (1 + longest**0.5)

    def height(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.longest - (vectors**2).sum(axis=-1), 0))

    def between(self, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Distance of every one of ``some`` from every one of ``others``."""
        inner = some @ others.T + np.outer(self.height(some), self.height(others))
        return np.sqrt(np.maximum(2 * self.longest - 2 * inner, 0))

    def from_score(self, length: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Distance at which a query of that squared length has that inner product with a vector."""
        return np.sqrt(np.maximum(length + self.longest - 2 * score, 0))


def _route(sphere: Sphere, routes: np.ndarray):
    """The nearest routing object of every vector, and how far it is."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                far = sphere.between(_matrix(batch["vector"], routes.shape[1]), routes)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["vector"], pa.array(far.argmin(axis=1), pa.int32()), pa.array(far.min(axis=1))],
                    names=["vec_id", "vector", "route", "distance"])
    return assign


def _pack(sphere: Sphere, routes: np.ndarray):
    """Pages of consecutive vectors of one route."""
    names = [part.split()[0] for part in PAGES_SCHEMA.split(",")]

    def page(rows: pa.Table) -> dict:
        vectors = _matrix(rows["vector"].combine_chunks(), routes.shape[1])
        route, ids = rows["route"][0].as_py(), rows["vec_id"].to_numpy()
        center = int(sphere.between(vectors, vectors.mean(axis=0, keepdims=True)).argmin())
        distances = sphere.between(vectors, vectors[center:center + 1])[:, 0]
        order = np.argsort(distances, kind="stable")
        parent = sphere.between(vectors[center:center + 1], routes[route:route + 1])[0, 0]
        turn = np.random.default_rng([abs(int(ids.min())), len(ids), route]).random()
        return dict(zip(names, [
            route, turn, parent, distances.max(), int(np.flatnonzero(order == center)[0]),
            ids[order], distances[order], vectors[order].astype(np.int32).ravel()], strict=True))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = rows if waiting is None else pa.concat_tables([waiting, rows])
            pages, waiting = _cut(rows)
            if pages:
                yield _pages_batch([page(x) for x in pages])
        if waiting is not None:
            yield _pages_batch([page(waiting)])
    return pack


def _cut(rows: pa.Table) -> tuple[list[pa.Table], pa.Table]:
    """Full pages, and the last one, which may go on."""
    route = rows["route"].to_numpy()
    starts = [0]
    for end in [*(np.flatnonzero(np.diff(route)) + 1).tolist(), len(route)]:
        starts += [*range(starts[-1] + PAGE, end, PAGE), end]
    tables = [rows.slice(a, b - a) for a, b in zip(starts, starts[1:])]
    return tables[:-1], tables[-1]


def _pages_batch(pages: list[dict]) -> pa.RecordBatch:
    types = [pa.int32(), pa.float64(), pa.float64(), pa.float64(), pa.int32(),
             pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.int32())]
    return pa.RecordBatch.from_arrays(
        [pa.array([page[name] for page in pages], kind) for name, kind in zip(pages[0], types, strict=True)], names=list(pages[0]))


class _Best:
    """The ``k`` best scores found for one query, ties to the smaller id."""

    def __init__(self, k: int, floor: int | None):
        self.k, self.floor, self.heap = k, floor, []

    def least(self) -> float:
        """A vector that scores less cannot be among the best."""
        own = self.heap[0][0] if len(self.heap) == self.k else -np.inf
        return own if self.floor is None else max(own, self.floor)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        keep = np.flatnonzero(scores >= self.least())
        if len(keep) > self.k:
            keep = keep[np.lexsort((ids[keep], -scores[keep]))[:self.k]]
        for score, vec_id in zip(scores[keep].tolist(), ids[keep].tolist()):
            (heapq.heappush if len(self.heap) < self.k else heapq.heappushpop)(self.heap, (int(score), -vec_id))


def _search(sphere: Sphere, routes: np.ndarray, queries: dict, k: int):
    """Visit the pages of a task, the most promising first for every query, and return each query's best vectors."""
    width = routes.shape[1]

    def visit(best: _Best, query: int, vector: np.ndarray, length: float, bounds: np.ndarray, pages: list) -> None:
        for at in np.argsort(bounds):
            reach = sphere.from_score(length, best.least()) + sphere.slack
            if bounds[at] > reach:
                break
            radius, center, ids, distances, vectors = pages[at]
            away = sphere.from_score(length, float(vectors[center] @ vector))
            if away - radius > reach:
                continue
            a, b = np.searchsorted(distances, [away - reach - sphere.slack, away + reach + sphere.slack])
            scores, near = vectors[a:b] @ vector, ids[a:b]
            others = near != query
            best.add(scores[others], near[others])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = queries["vectors"].astype(np.float64)
        # Inner products are exact in floating point up to 53 bits, and in whole numbers up to 63.
        kind = np.float64 if sphere.longest < 2**53 else np.int64
        lengths = (vectors**2).sum(axis=1)
        inner = vectors @ routes.T
        to_routes = sphere.from_score(lengths[:, None], inner)
        best = [_Best(k, floor) for floor in queries["floors"]]
        for batch in batches:
            if not batch.num_rows:
                continue
            column = {name: batch[name] for name in batch.schema.names}
            radius, parent = column["radius"].to_numpy(), column["parent_distance"].to_numpy()
            pages = []
            for i in range(batch.num_rows):
                pages.append((
                    radius[i], column["center"][i].as_py(), column["ids"][i].values.to_numpy(),
                    column["distances"][i].values.to_numpy(), column["vectors"][i].values.to_numpy().reshape(-1, width).astype(kind)))
            route = column["route"].to_numpy()
            for i, vector in enumerate(vectors.astype(kind)):
                bounds = np.abs(to_routes[i, route] - parent) - radius
                visit(best[i], queries["ids"][i], vector, lengths[i], bounds, pages)
        rows = [(key, -vec_id, score) for key, found in zip(queries["keys"], best) for score, vec_id in found.heap]
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, pa.int64()) for values in (zip(*rows) if rows else ([], [], []))], names=["query", "vec_id", "score"])
    return search


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of every query; each has a few rows from every task."""
    highest = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id", "score"))), 1, k)
    return found.groupBy("query").agg(highest.alias("best")).select("query", F.inline("best")).drop("order")


def top_matches(table: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` other rows with the highest inner product, for every row that ``is_query`` picks.

    Vectors are compared as whole numbers, 256 times their components rounded
    down. Those that are NULL or hold NULL or non-finite components take no
    part, nor do rows without an id and vectors too long for 64-bit scores; short vectors
    count as filled up with zeros. Rows that repeat a query's id are not its
    matches, and are queries themselves. Returns ``query_id, rank, vec_id,
    score``, ties going to the smaller id; fewer than ``k`` rows if there are
    no more.
    """
    spark = table.sparkSession
    ship_package(spark)
    points = stored(
        table.select(F.col(id_col).cast("long").alias("vec_id"), whole_vector(F.col(vector_col)).alias("vector"),
                     F.coalesce(is_query, F.lit(False)).alias("asks"))
        .where("vec_id IS NOT NULL AND vector IS NOT NULL"), "vectors")
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x.cast("long") * x)
    longest, width, n = points.agg(F.max(square), F.max(F.size("vector")), F.count("*")).first()
    sphere = Sphere(longest or 0)
    picked = points.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(ROUTES).toArrow()
    routes = _matrix(picked["vector"].combine_chunks(), width) if n else np.zeros((1, 1))

    placed = points.select("vec_id", "vector").mapInArrow(
        _route(sphere, routes), "vec_id long, vector array<int>, route int, distance double")
    order = ["route", "distance", "vec_id"]
    filled = F.concat("vector", F.array_repeat(F.lit(0), F.lit(width or 0) - F.size("vector"))).alias("vector")
    tree = stored(
        placed.select("vec_id", filled, "route", "distance").repartitionByRange(partitions_for(points), *order)
        .sortWithinPartitions(*order).mapInArrow(_pack(sphere, routes), PAGES_SCHEMA), "metric-tree")
    pages = tree.count()

    asking = running_totals(points.where("asks"), F.lit(0), [F.col("vec_id")]).select(
        F.col("position").alias("query"), "row.vec_id", "row.vector")
    asking = stored(asking.withColumn("block", F.floor(F.col("query") / BLOCK)), "queries")
    results = [spark.createDataFrame([], FOUND_SCHEMA)]
    for block in range((asking.agg(F.max("block")).first()[0] or 0) + 1):
        rows = asking.where(F.col("block") == block).drop("block").toArrow()
        queries = {"keys": rows["query"].to_pylist(), "ids": rows["vec_id"].to_pylist(), "floors": [None] * len(rows)}
        if not len(rows):
            continue
        queries["vectors"] = _matrix(rows["vector"].combine_chunks(), width)
        best, done, upto = None, 0.0, min(1.0, FIRST_PAGES / pages)
        while done < 1:
            found = tree.where((F.col("turn") >= done) & (F.col("turn") < upto)).drop("turn").mapInArrow(
                _search(sphere, routes, queries, k), FOUND_SCHEMA)
            best = stored(_best(found if best is None else found.unionByName(best), k), "best")
            done, upto = upto, min(1.0, 2 * upto)
            if done < 1:
                floors = {r["query"]: r["floor"] for r in best.groupBy("query").agg(
                    F.min("score").alias("floor"), F.count("*").alias("n")).where(F.col("n") == k).collect()}
                queries["floors"] = [floors.get(key) for key in queries["keys"]]
        results.append(best)
    found = results[0]
    for block in results[1:]:
        found = found.unionByName(block)
    ranked = found.groupBy("query").agg(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("order"), "vec_id", "score"))).alias("best"))
    return ranked.join(asking.select("query", F.col("vec_id").alias("query_id")), "query").select(
        "query_id", F.posexplode("best").alias("rank", "match")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "match.vec_id", "match.score")

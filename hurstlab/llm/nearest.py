"""Approximate nearest neighbours by inner product, with early abandoning of candidates.

Vectors are extended by one component so that the largest inner product is the smallest distance,
rotated at random, and dealt to inverted lists.  Within a probed list, distances grow over blocks of
columns; a candidate is abandoned as soon as a hypothesis test on its partial distance says that it
will not beat the best found so far.  What remains is ranked by the exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hurstlab.llm.stored import stored
from hurstlab.llm.words import mix
from hurstlab.sources.tables import read_table

NEAREST = 20
TRAINING_VECTORS = 20_000
KNOWN_VECTORS = 4096
TRIED_QUERIES = 200
FOUND = 0.97
COLUMNS = 16
DOUBT = 2.1
ROWS_TOGETHER = 512
CELL_VECTORS = 4096
CELL_QUERIES = 1024
COPY_GROUPS = 64


@dataclass
class Index:
    rotation: np.ndarray
    centres: np.ndarray  # rotated
    longest: float
    known: np.ndarray  # some rotated vectors, for a first bound on every query's distances
    probed: int = 1

    def rotate(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        rest = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(1), 0))
        return (np.hstack([vectors, rest[:, None]]) @ self.rotation).astype(np.float32)

    @property
    def slack(self) -> float:
        """More than the rounding error of a squared distance between 32-bit vectors."""
        return 1e-5 * self.longest**2

    def bound(self, rotated: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Squared distance within which each query has k other known vectors, and which lists hold those."""
        lists = np.zeros((len(rotated), len(self.centres)), bool)
        if len(self.known) <= k:
            return np.full(len(rotated), np.inf), lists
        distance = (rotated**2).sum(1)[:, None] + (self.known**2).sum(1) - 2 * rotated @ self.known.T
        near = np.argpartition(distance, k, axis=1)[:, : k + 1]
        np.put_along_axis(lists, self.nearest_lists(self.known, 1)[:, 0][near], True, axis=1)
        return np.take_along_axis(distance, near, axis=1).max(1).astype(np.float64), lists

    def nearest_lists(self, rotated: np.ndarray, n: int) -> np.ndarray:
        distance = (self.centres**2).sum(1) - 2 * rotated @ self.centres.T
        return np.argsort(distance, axis=1, kind="stable")[:, :n]


def usable(vector: Column) -> Column:
    """Not null, not zero, and without null or non-finite components."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(good & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def fit(vectors: DataFrame, lists: int | None = None) -> Index:
    """Rotation and list centres (k-means) from a bounded sample; the default number of lists follows the square root of the rows."""
    n, longest = vectors.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    chance = F.xxhash64("id", F.lit(11)) / 2.0**64 + 0.5
    rows = vectors.where(chance < TRAINING_VECTORS / max(n, 1)).select("id", "vector").collect() or vectors.limit(1).collect()
    sample = np.array([r["vector"] for r in sorted(rows)], np.float64)
    draw = np.random.default_rng(0)
    rotation = np.linalg.qr(draw.normal(size=(sample.shape[1] + 1,) * 2))[0]
    index = Index(rotation, np.zeros((1, len(rotation)), np.float32), float(np.sqrt(longest)), np.zeros((0, len(rotation))))
    points = index.rotate(sample)
    index.known = points[:KNOWN_VECTORS]
    lists = min(lists or max(1, int(np.sqrt(n) / 2)), len(points))
    index.centres = points[draw.choice(len(points), lists, replace=False)]
    for _ in range(8):
        own = index.nearest_lists(points, 1)[:, 0]
        sums = np.zeros_like(index.centres, np.float64)
        np.add.at(sums, own, points)
        sizes = np.bincount(own, minlength=lists)
        index.centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], index.centres).astype(np.float32)
    index.probed = lists_to_probe(index, sample, points)
    return index


def lists_to_probe(index: Index, sample: np.ndarray, points: np.ndarray) -> int:
    """How many lists hold a share FOUND of the true neighbours that sampled queries have in the sample."""
    tried = sample[:: max(1, len(sample) // TRIED_QUERIES)]
    true = np.argsort(-(tried @ sample.T), axis=1, kind="stable")[:, 1 : NEAREST + 1]
    order = np.argsort(index.nearest_lists(index.rotate(tried, queries=True), len(index.centres)), axis=1)
    place = np.take_along_axis(order, index.nearest_lists(points, 1)[:, 0][true], axis=1)
    return int(np.quantile(place, FOUND)) + 1 if place.size else len(index.centres)


def first_copies(vectors: DataFrame, keep: int) -> DataFrame:
    """The `keep` smallest ids of each different vector.  Ties go to smaller ids, so no other copy can be a result."""
    for part in (F.pmod(F.xxhash64("id"), F.lit(COPY_GROUPS)), F.lit(0)):
        place = F.row_number().over(Window.partitionBy("vector", "part").orderBy("id"))
        vectors = vectors.withColumn("part", part).withColumn("place", place).where(F.col("place") <= keep).drop("place", "part")
    return vectors


def search_cell(ids: np.ndarray, vectors: np.ndarray, asked: np.ndarray, queries: np.ndarray, limit: np.ndarray, index: Index, k: int):
    """The k best candidates of each query among the cell's vectors: query row, vector row, inner product."""
    points, sought = index.rotate(vectors), index.rotate(queries, queries=True)
    size = points.shape[1]
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    limit = limit + index.slack
    for start in range(0, len(points), ROWS_TOGETHER):
        part = points[start : start + ROWS_TOGETHER]
        a, b = part[:, :COLUMNS], sought[:, :COLUMNS]
        partial = (b**2).sum(1)[:, None] + (a**2).sum(1) - 2 * b @ a.T
        q, v = np.nonzero(partial <= (limit * COLUMNS / size * (1 + DOUBT / np.sqrt(COLUMNS)) ** 2)[:, None] + index.slack)
        partial = partial[q, v]
        for seen in range(COLUMNS, size, COLUMNS):
            partial = partial + ((part[v, seen : seen + COLUMNS] - sought[q, seen : seen + COLUMNS]) ** 2).sum(1)
            now = min(seen + COLUMNS, size)
            doubt = (1 + DOUBT / np.sqrt(now)) ** 2 if now < size else 1
            stay = partial <= limit[q] * now / size * doubt + index.slack
            q, v, partial = q[stay], v[stay], partial[stay]
        v = v + start
        other = asked[q] != ids[v]
        q, v = q[other], v[other]
        score = (queries[q] * vectors[v]).sum(1)
        q, v, score = (np.concatenate(x) for x in zip(best, (q, v, score)))
        order = np.lexsort((ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        best = q[rank < k], v[rank < k], score[rank < k]
        last = np.flatnonzero(rank == k - 1)
        bound = (queries[q[last]] ** 2).sum(1) + index.longest**2 - 2 * score[last] + index.slack
        limit[q[last]] = np.minimum(limit[q[last]], bound)
    return best


def search(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = NEAREST) -> DataFrame:
    """Rows where is_query holds search all other rows: query_id, rank (from 1), id, score (the inner product).

    Vectors that are null or zero, hold null or non-finite components, or have another length than most
    take no part, nor do rows without an id.  Equal scores go to the smaller id.  A query gets all candidates if there are fewer
    than k.  Ids must be unique longs; other columns are not read.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("query"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = f"query_id long, rank int, {id_col} long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size = sizes["size"]
    rows = stored(rows.where(F.size("vector") == size), "vectors")
    index = fit(rows)
    count = len(index.centres)

    def lists_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = index.nearest_lists(index.rotate(matrix(batch["vector"], size)), 1)[:, 0]
            yield pa.record_batch([batch["id"], batch["vector"], pa.array(near.astype(np.int32))], ["id", "vector", "list"])

    kinds = "id long, vector array<double>, list int"
    held = stored(first_copies(rows.select("id", "vector"), k + 1).mapInArrow(lists_of, kinds), "lists")
    filled = np.zeros(count, np.int64)
    for r in held.groupBy("list").count().collect():  # one row per list
        filled[r["list"]] = r["count"]
    parts = -(-filled // CELL_VECTORS)

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = index.rotate(matrix(batch["vector"], size), queries=True)
            near = index.nearest_lists(points, count)
            limit, needed = index.bound(points, k)
            reached = np.cumsum(filled[near], 1) - filled[near]
            wanted = ((np.arange(count) < index.probed) | (reached < 4 * k) | np.take_along_axis(needed, near, axis=1)) & (filled[near] > 0)
            row, place = np.nonzero(wanted)
            yield pa.record_batch([batch["id"].take(pa.array(row)), batch["vector"].take(pa.array(row)), pa.array(near[row, place].astype(np.int32)), pa.array(limit[row])],
                                  ["id", "vector", "list", "limit"])

    asked = stored(rows.where("query").select("id", "vector").mapInArrow(probes, f"{kinds}, limit double"), "probes")
    askers = np.zeros(count, np.int64)
    for r in asked.groupBy("list").count().collect():  # one row per list
        askers[r["list"]] = r["count"]
    shares = np.maximum(-(-askers // CELL_QUERIES), 1)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Deal a list's vectors and queries to cells of bounded size; each query meets each vector once."""
        for batch in batches:
            own, query = batch["list"].to_numpy(), batch["query"].to_numpy(zero_copy_only=False)
            chance = mix(batch["id"].to_numpy().astype(np.uint64), 12) >> np.uint64(1)
            copies = np.where(query, parts[own], shares[own])
            row = np.repeat(np.arange(len(own)), copies)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
            one = (chance[row] % np.where(query, shares[own], parts[own])[row].astype(np.uint64)).astype(np.int64)
            part, share = np.where(query[row], nth, one), np.where(query[row], one, nth)
            at = pa.array(row)
            yield pa.record_batch([batch["list"].take(at), pa.array(part), pa.array(share), batch["id"].take(at), batch["vector"].take(at),
                                   batch["query"].take(at), batch["limit"].take(at)],
                                  ["list", "part", "share", "id", "vector", "query", "limit"])

    def best_of(table: pa.Table) -> pa.Table:
        query = table["query"].to_numpy()
        own, values = table["id"].to_numpy(), matrix(table["vector"].combine_chunks(), size)
        q, v, score = search_cell(own[~query], values[~query], own[query], values[query], table["limit"].to_numpy()[query], index, k)
        return pa.table({"query_id": own[query][q], "id": own[~query][v], "score": score})

    both = held.withColumns({"query": F.lit(False), "limit": F.lit(0.0)}).unionByName(asked.withColumn("query", F.lit(True)))
    dealt = both.mapInArrow(cells, "list int, part long, share long, id long, vector array<double>, query boolean, limit double")
    found = dealt.groupBy("list", "part", "share").applyInArrow(best_of, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)

"""Exact top-k search by inner product, as a join over Voronoi cells.

Vectors lie nearest to one of a bounded number of pivots. With one more component that lifts every vector to the length
of the longest one, a larger inner product means a smaller distance, so distances to pivots bound which vectors a cell's
queries can need. Only those are sent to the queries, which are answered in blocks of bounded size on both sides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revline.settings import materialize

#: Rows of scores held at once while a block is answered.
QUERY_ROWS = 256


def whole_numbers(embedding: Column | str, scale: int = 256) -> Column:
    """Every component times scale, rounded down; null for a vector that is null or holds a null or non-finite component."""
    vector = F.col(embedding) if isinstance(embedding, str) else embedding
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~broken, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    flat = (vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors).flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), width)


def _in_cells(rows: DataFrame, pivots: np.ndarray, top: float, lift: bool) -> DataFrame:
    """Add each vector's nearest pivot and the distance to it; lift: to the length whose square is top."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"), pivots.shape[1] - 1).astype(float)
            size = (x * x).sum(1)
            last = np.sqrt(np.maximum(top - size, 0)) if lift else np.zeros(len(x))
            squares = ((size + last * last)[:, None] + (pivots * pivots).sum(1)
                       - 2 * (x @ pivots[:, :-1].T + last[:, None] * pivots[:, -1]))
            cell = squares.argmin(1)
            near = np.sqrt(np.maximum(squares[np.arange(len(x)), cell], 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(near)],
                                             ["vec_id", "vector", "cell", "distance"])
    return rows.mapInArrow(run, "vec_id long, vector array<long>, cell int, distance double")


def _plan(pivots: np.ndarray, queries: list, data: list, k: int, slack: float, block_rows: int) -> tuple[list, list]:
    """Groups of query cells, and the distances from each data cell's pivot that a group can need.

    Returns (cell, group, parts, chunks) for query cells and (cell, group, low, high, parts, chunks) for data cells: a
    group's queries are dealt into parts and its data into chunks of about block_rows.
    """
    apart = np.sqrt(np.maximum(((pivots[:, None] - pivots) ** 2).sum(2), 0))
    known = np.array([r["cell"] for r in data])
    closest = np.sort(np.concatenate([apart[:, [r["cell"]]] + np.array(r["closest"]) for r in data], axis=1), axis=1)
    reach = {}
    for r in queries:  # a query's own row may be among the k + 1 vectors that are surely this near
        kth = closest[r["cell"], k] if closest.shape[1] > k else math.inf
        reach[r["cell"]] = 2 * r["farthest"] + kth + slack
    asking, needed, waiting = [], [], {r["cell"]: r["rows"] for r in queries}
    while waiting:
        group = next(iter(waiting))
        cells, rows = [], 0
        for cell in sorted(waiting, key=lambda c: (apart[group, c], c)):
            if cells and rows + waiting[cell] > block_rows:
                break
            cells.append(cell)
            rows += waiting.pop(cell)
        low = np.min([apart[c, known] - reach[c] for c in cells], axis=0)
        high = np.max([apart[c, known] + reach[c] for c in cells], axis=0)
        touched = [(r, lo, hi) for r, lo, hi in zip(data, low.tolist(), high.tolist())
                   if lo <= r["farthest"] and hi >= r["closest"][0]]
        parts = -(-rows // block_rows)
        chunks = max(1, -(-sum(r["rows"] for r, _, _ in touched) // block_rows))
        asking += [(int(c), int(group), parts, chunks) for c in cells]
        needed += [(r["cell"], int(group), lo, hi, parts, chunks) for r, lo, hi in touched]
    return asking, needed


def _answer(k: int, width: int, exact_in_float: bool):
    """Answer one block of queries from one block of vectors: each query's k highest scores there."""
    kind, nothing = (float, -np.inf) if exact_in_float else (np.int64, np.iinfo(np.int64).min)

    def run(queries: pa.Table, data: pa.Table) -> pa.Table:
        data = data.sort_by("vec_id")
        asked, ids = (t.column("vec_id").to_numpy() for t in (queries, data))
        q, x = (_matrix(t.column("vector"), width).astype(kind) for t in (queries, data))
        found = [(np.zeros(0, np.int64),) * 3]
        for start in range(0, len(q) if len(x) else 0, QUERY_ROWS):
            own = asked[start:start + QUERY_ROWS]
            scores = q[start:start + QUERY_ROWS] @ x.T
            scores[own[:, None] == ids] = nothing
            rows = np.arange(len(own))
            for _ in range(min(k, len(ids))):
                best = scores.argmax(1)  # the first of equal scores, so the smallest id
                score = scores[rows, best]
                real = score > nothing
                found.append((own[real], ids[best[real]], score[real].astype(np.int64)))
                scores[rows, best] = nothing
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["query_id", "vec_id", "score"])
    return run


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = 256, block_rows: int = 50_000) -> DataFrame:
    """The k other vectors with the highest inner product for each query: query_id, rank (from 1), vec_id, score.

    vectors: vec_id (long) and vector (array of long); is_query picks the rows that are queries. Equal scores go to the
    smaller vec_id; a query with fewer than k others gets all. Rows without an id or vector, or with a null component,
    take no part. A shorter vector counts as ending in zeros. Rows that share a query's vec_id are never its matches;
    an id with several query vectors asks with the smallest; repeated rows otherwise count each. Scores are exact within
    64 bits.

    pivots: vectors taken as cell centres, all held by the driver. block_rows: queries and vectors in a task, about.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
                         & ~F.exists("vector", lambda x: x.isNull())).select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    width, top = rows.agg(F.max(F.size("vector")), F.max(square)).first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width - F.size("vector"))))
    centres = np.array([r.vector for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()], float)
    centres = centres.reshape(-1, width)
    lifted = np.sqrt(np.maximum(top - (centres * centres).sum(1), 0))
    centres = np.unique(np.hstack([centres, lifted[:, None]]), axis=0)

    data = materialize(_in_cells(rows.select("vec_id", "vector"), centres, top, lift=True))
    asked = rows.where("asks").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    queries = materialize(_in_cells(asked, centres, top, lift=False))
    nearest = (data.select("cell", "distance", F.row_number().over(Window.partitionBy("cell").orderBy("distance")).alias("n"))
               .where(F.col("n") <= k + 1).groupBy("cell").agg(F.sort_array(F.collect_list("distance")).alias("closest")))
    per_cell = lambda frame: frame.groupBy("cell").agg(F.count("*").alias("rows"), F.max("distance").alias("farthest"))
    asking, needed = _plan(centres, per_cell(queries).collect(), per_cell(data).join(nearest, "cell").collect(), k,
                           1e-5 * math.sqrt(top) + 1e-9, block_rows)

    # both tables have at most one row for each pair of cells
    asking = F.broadcast(spark.createDataFrame(asking, "cell int, grp int, parts long, chunks long"))
    needed = F.broadcast(spark.createDataFrame(needed, "cell int, grp int, low double, high double, parts long, chunks long"))
    dealt = lambda count: F.pmod(F.xxhash64("vec_id"), count)
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    left = queries.join(asking, "cell").select("grp", dealt(F.col("parts")).alias("part"), every("chunks").alias("chunk"), "vec_id", "vector")
    right = (data.join(needed, "cell").where("distance between low and high")
             .select("grp", every("parts").alias("part"), dealt(F.col("chunks")).alias("chunk"), "vec_id", "vector"))
    keys = ["grp", "part", "chunk"]
    best = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
            .applyInArrow(_answer(k, width, top < 2 ** 53), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Nearest neighbours by inner product, from int8 products of matrix blocks with error bounds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of queries and in a block of candidates. Each pair of blocks is one task's work.
QUERY_BLOCK, ROW_BLOCK = 16384, 8192

#: Rows of a product tile inside a task.
TILE = 512

FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers from -127 to 127, each row's scale, and the length of each row's rounding error."""
    scale = np.abs(x).max(axis=1) / 127
    scale[scale == 0] = 1
    codes = np.rint(x / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(x - codes * scale[:, None], axis=1)


def nearest_in_block(ids: np.ndarray, queries: np.ndarray, row_ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, inner product) of each query's ``k`` largest products, ties to smaller ids.

    The int8 codes give every product up to a known error. Only pairs that can still be
    among the largest are computed from the original vectors.
    """
    q_code, q_scale, q_error = quantise(queries)
    r_code, r_scale, r_error = quantise(rows)
    r_length = np.linalg.norm(rows, axis=1)
    q_kept = np.linalg.norm(queries, axis=1) + q_error  # bounds the length of the rounded query
    # Products of int8 codes are whole numbers that float32 sums hold exactly up to 1,040 places.
    exact = np.float32 if rows.shape[1] <= 1040 else np.float64
    r_code, out = r_code.astype(exact).T, []
    for at in range(0, len(ids), TILE):
        part = slice(at, at + TILE)
        near = (q_code[part].astype(exact) @ r_code) * (q_scale[part, None] * r_scale).astype(np.float64)
        error = (q_error[part, None] * r_length + q_kept[part, None] * r_error) * (1 + 1e-6) + 1e-12 * q_kept[part, None] * r_length
        own = ids[part, None] == row_ids
        low = np.where(own, -np.inf, near - error)
        limit = np.partition(low, -k, axis=1)[:, -k] if k < low.shape[1] else np.full(len(low), -np.inf)
        q, r = np.nonzero((near + error >= limit[:, None]) & ~own)
        for piece in range(0, len(q), 1 << 18):
            a, b = q[piece : piece + (1 << 18)], r[piece : piece + (1 << 18)]
            out.append((a + at, b, (queries[a + at] * rows[b]).sum(axis=1)))
    q, r, score = (np.concatenate(x) if out else np.empty(0, int) for x in (zip(*out) if out else ((), (), ())))
    order = np.lexsort((row_ids[r], -score, q))
    q, r, score = q[order], r[order], score[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return ids[q[rank < k]], row_ids[r[rank < k]], score[rank < k]


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _first_of_each(ids: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row for each id; of rows that repeat an id, the smallest vector."""
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*x.T[::-1], ids))
        ids, x = ids[order], x[order]
        ids, at = np.unique(ids, return_index=True)
        x = x[at]
    return ids, x


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query row its ``k`` largest inner products with all other rows.

    ``is_query`` is an SQL condition on ``vec_id``. Scores are computed in double precision
    from the original vectors; equal ones are ranked by ``vec_id``. Rows without an id, and
    vectors that are null, empty, zero or hold a null or a number that isn't finite, take no
    part. Rows that repeat an id count as one, with the smallest of their vectors. Vectors
    are compared only with those of the same length. A query with fewer than ``k`` others gets
    them all.
    """
    x = F.col("embedding")
    fit = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & fit).select("vec_id", "embedding", F.size(x).alias("length"), F.expr(is_query).alias("asks"))
    n = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("asks")).first()
    row_blocks, query_blocks = -(-n["rows"] // ROW_BLOCK) or 1, -(-n["asks"] // QUERY_BLOCK) or 1
    part = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    copies = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    base = ["length", "vec_id", "embedding"]
    queries = rows.where("asks").select(*base, F.lit(True).alias("asks"), part(query_blocks).alias("q"), copies(row_blocks).alias("r"))
    others = rows.select(*base, F.lit(False).alias("asks"), copies(query_blocks).alias("q"), part(row_blocks).alias("r"))

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, x = table["vec_id"].to_numpy(), _vectors(table["embedding"])
        if not asks.any() or asks.all():
            return FOUND.empty_table()
        found = nearest_in_block(*_first_of_each(ids[asks], x[asks]), *_first_of_each(ids[~asks], x[~asks]), k)
        return pa.Table.from_arrays([pa.array(v) for v in found], schema=FOUND)

    found = queries.union(others).groupBy("length", "q", "r").applyInArrow(search, "query_id long, vec_id long, score double")
    # Spark keeps only the k best of each query on either side of this exchange.
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

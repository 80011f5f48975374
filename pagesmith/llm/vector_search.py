"""Exact top-k search by inner product over KD-trees, one tree per shard of the vectors.

A tree splits its vectors at the median of the widest dimension and keeps a tight bounding
box for each node. A query visits nodes best first by the highest product that their box
allows, and stops when that falls below its k-th best score. Every query is first answered
in one shard; the k-th score found there goes with it to the others, where it prunes from
the start.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagesmith.session import checkpointed, ship_package

LEAF = 256
MATCHES = "query_id bigint, vec_id bigint, score bigint"


def whole_components(vector: Column | str, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of each component as ``array<bigint>``; null for a vector that
    is null or holds null, NaN or an infinite component."""
    x = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(finite, F.transform(x, lambda v: F.floor(v.cast("double") * scale)))


class KdTree:
    """Vectors in leaves of up to 256, with their boxes."""

    def __init__(self, ids, vectors) -> None:
        import numpy as np

        order = np.arange(len(ids))
        self.spans, self.children, low, high = [], [], [], []
        todo = [(0, len(ids), -1)]
        while todo:
            first, last, parent = todo.pop()
            node, part = len(self.spans), vectors[order[first:last]]
            low.append(part.min(axis=0))
            high.append(part.max(axis=0))
            self.spans.append((first, last))
            self.children.append([])
            if parent >= 0:
                self.children[parent].append(node)
            if last - first > LEAF and (high[-1] > low[-1]).any():
                half = (last - first) // 2
                widest = part[:, np.argmax(high[-1] - low[-1])]
                order[first:last] = order[first:last][np.argpartition(widest, half)]
                todo += [(first, first + half, node), (first + half, last, node)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.low, self.high = np.array(low), np.array(high)

    def top(self, query, own: int, k: int, floor: int | None) -> list[tuple[int, int]]:
        """The ``k`` best ``(score, id)`` of ids other than ``own``, ties to smaller ids,
        leaving out those known to score under ``floor``. An id stored several times takes
        one place, with its best score."""
        import numpy as np

        bounds = (np.maximum(query, 0) @ self.high.T + np.minimum(query, 0) @ self.low.T).tolist()
        queue, best, kth = [(-bounds[0], 0)], [], floor
        while queue:
            bound, node = heapq.heappop(queue)
            if kth is not None and -bound < kth:
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-bounds[child], child))
                continue
            first, last = self.spans[node]
            scores, ids = self.vectors[first:last] @ query, self.ids[first:last]
            take = ids != own
            if kth is not None:
                take &= scores >= kth
            each = {}
            for score, i in sorted(best + list(zip((-scores[take]).tolist(), ids[take].tolist()))):
                each.setdefault(i, score)
            best = [(score, i) for i, score in each.items()][:k]
            if len(best) == k:
                kth = -best[-1][0] if kth is None else max(kth, -best[-1][0])
        return [(-score, i) for score, i in best]


def _matrix(table: pa.Table):
    import numpy as np

    values = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(table.num_rows, -1).astype(np.int64)


def _searched(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's best matches within its shard, dimensions and query block."""

    def run(table: pa.Table) -> pa.Table:
        stored, asked = (table.filter(pc.equal(table.column("asks"), asks)) for asks in (False, True))
        rows = []
        if stored.num_rows and asked.num_rows:
            tree = KdTree(stored.column("vec_id").to_numpy(), _matrix(stored))
            for own, floor, query in zip(asked.column("vec_id").to_pylist(), asked.column("floor").to_pylist(), _matrix(asked)):
                rows += [(own, i, score) for score, i in tree.top(query, own, k, floor)]
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    use = ["vec_id", "v", "dims", "shard", "block", "floor", "asks"]
    both = vectors.withColumns({"floor": F.lit(None).cast("bigint"), "asks": F.lit(False)}).select(use)
    both = both.unionByName(queries.withColumn("asks", F.lit(True)).select(use))
    return both.groupBy("dims", "shard", "block").applyInArrow(run, MATCHES)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, shard_rows: int = 50_000, block_queries: int = 5_000) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row where ``is_query`` holds, the ``k``
    other rows with the highest inner product, ties to the smaller id.

    ``vectors`` needs ``vec_id`` and ``vector`` (``array<bigint>``); rows with null in
    either take no part, and vectors are compared with those of their own length. Rows
    with the query's own id are not its matches, and an id stored several times is one
    match, with its highest product. One task holds about ``shard_rows``
    vectors and ``block_queries`` queries; past that the shards and blocks grow in number."""
    ship_package(vectors.sparkSession)
    valid = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0))
    rows = checkpointed(valid.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("vector").alias("v"), F.size("vector").alias("dims"), is_query.alias("asks")))
    n, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = n // shard_rows + 1, asking // block_queries + 1

    def part(of: str, count: int) -> Column:
        return F.pmod(F.xxhash64(F.col("vec_id"), F.lit(of)), F.lit(count)).cast("int")

    once_each = lambda found: found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    stored = rows.select("vec_id", "v", "dims", part("shard", shards).alias("shard"), every(blocks).alias("block"))
    queries = rows.where("asks").select("vec_id", "v", "dims", part("first", shards).alias("home"), part("block", blocks).alias("block"))
    at_home = checkpointed(once_each(_searched(stored, queries.select("*", F.col("home").alias("shard"), F.lit(None).cast("bigint").alias("floor")), k)))
    kth = at_home.groupBy("query_id").agg(F.when(F.count("score") >= k, F.min("score")).alias("floor"))
    onward = queries.join(kth, queries["vec_id"] == kth["query_id"], "left").select("*", every(shards).alias("shard"))
    found = at_home.unionByName(_searched(stored, onward.where(F.col("shard") != F.col("home")), k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = once_each(found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

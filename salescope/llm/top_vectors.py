"""Exact nearest vectors by inner product, in three phases.

The components of all vectors are dealt to a few lists, and an inner product is
the sum of its parts by list.  First, each list names those with its highest
parts among every sixteenth candidate; the k-th best full score of them is a safe
cutoff, as at least k candidates reach it.  Second, a candidate whose parts all
stay below the cutoff divided by the number of lists can't reach the cutoff, so
each list passes on only entries from there up.  Third, the full scores of what
was passed on are resolved exactly.

Vectors are packed in blocks of bounded size, similar ones together.  A block of
queries meets one block of candidates after the other, keeps its best k entries,
raises its cutoffs with them, and skips blocks that can't hold a better one.  So a
task returns at most k entries per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.tables import stored

QUERY_BLOCK = 512
CANDIDATE_BLOCK = 2048
LISTS = 2
NAMED = 16
"""The first phase looks at one candidate in so many."""
EXACT = {np.float32: 2.0**24, np.float64: 2.0**53}
"""Below them, floating-point sums of whole numbers are exact."""
LOWEST = -(2**60)
"""Cutoff of a query that every candidate reaches."""


def quantized(vectors: DataFrame, id_col: str, vector: str, scale: int) -> DataFrame:
    """Rows as (id, vector of whole numbers); vectors that are null or hold
    null or non-finite components are left out."""
    number = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(number, lambda x: F.floor(x * scale).cast("long"))
    return vectors.where(F.col(vector).isNotNull() & finite).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"))


def similar_together(rows: DataFrame) -> DataFrame:
    """Sort the vectors of each partition by the signs of their first components."""
    signs = F.transform(F.slice("vector", 1, 16), lambda x: x >= 0)
    return rows.sortWithinPartitions(signs)


def packed(rows: DataFrame, size: int) -> DataFrame:
    """Pack vectors of equal length in blocks of up to ``size``: their ids and
    their numbers row by row, in the smallest type that holds them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def close(width: int) -> pa.RecordBatch:
            ids, numbers = (np.concatenate(part) for part in zip(*waiting.pop(width)))
            kind = np.result_type(*map(np.min_scalar_type, (numbers.min(initial=-1), numbers.max(initial=0))))
            columns = [[ids.tobytes()], [numbers.astype(kind).tobytes()], [kind.str]]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["ids", "numbers", "kind"])

        for batch in batches:
            ids = batch.column(0).to_numpy()
            widths = np.diff(batch.column(1).offsets.to_numpy())
            numbers = batch.column(1).flatten().to_numpy()
            starts = np.cumsum(widths) - widths
            for width in np.unique(widths).tolist():
                chosen = np.flatnonzero(widths == width)
                for i in range(0, len(chosen), size):
                    some = chosen[i : i + size]
                    waiting.setdefault(width, []).append((ids[some], numbers[starts[some][:, None] + np.arange(width)]))
                    if sum(len(part[0]) for part in waiting[width]) >= size:
                        yield close(width)
        for width in list(waiting):
            yield close(width)

    return rows.mapInArrow(pack, "ids binary, numbers binary, kind string")


def unpack(ids: bytes, numbers: bytes, kind: str) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, np.int64)
    return found, np.frombuffer(numbers, kind).reshape(len(found), -1)


Meeting = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[Meeting]:
    """Blocks that meet and hold vectors of equal length: query ids, cutoffs,
    queries, candidate ids, candidates."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            query_ids, queries = unpack(row["query_ids"], row["queries"], row["query_kind"])
            ids, candidates = unpack(row["ids"], row["numbers"], row["kind"])
            if queries.shape[1] == candidates.shape[1] + 1:
                yield query_ids, queries[:, 0].astype(np.int64), queries[:, 1:], ids, candidates


def by_queries(met: Iterator[Meeting]) -> Iterator[Iterator[Meeting]]:
    """Successive meetings of the same block of queries."""
    return (group for _, group in groupby(met, lambda meeting: meeting[0].tobytes()))


def largest(numbers: np.ndarray) -> float:
    return max(float(numbers.max(initial=0)), -float(numbers.min(initial=0)))


def highest_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """A score per query that no candidate of the block exceeds, from the range of each component."""
    low, high = (edge.astype(np.int64) for edge in (candidates.min(axis=0), candidates.max(axis=0)))
    return np.maximum(queries, 0) @ high + np.minimum(queries, 0) @ low


class BlockPair:
    """Partial inner products of a block of queries with a block of candidates."""

    def __init__(self, queries: np.ndarray, candidates: np.ndarray, lists: int):
        bound = largest(queries) * largest(candidates) * max(1, queries.shape[1]) * lists
        kind = next((kind for kind, limit in EXACT.items() if bound < limit), np.int64)
        edges = np.linspace(0, queries.shape[1], lists + 1).astype(int)
        self.parts = [
            queries[:, a:b].astype(kind) @ candidates[:, a:b].astype(kind).T for a, b in zip(edges[:-1], edges[1:])
        ]

    def named(self, k: int, skip: np.ndarray) -> np.ndarray:
        """For every query, the full scores of the candidates that lead a list;
        the lowest number stands for all others."""
        total = sum(self.parts).astype(np.int64)
        leaders = np.zeros(total.shape, bool)
        for part in self.parts:
            part = np.where(skip, part.min(initial=0) - 1, part)
            top = np.argpartition(part, -k, axis=1)[:, -k:] if part.shape[1] > k else np.arange(part.shape[1])[None, :]
            np.put_along_axis(leaders, np.broadcast_to(top, (len(part), top.shape[1])), True, axis=1)
        return np.where(leaders & ~skip, total, LOWEST)

    def resolved(self, cutoffs: np.ndarray, skip: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, candidate and full score of all entries that reach the query's cutoff."""
        share = np.ceil(cutoffs / len(self.parts))[:, None]
        passed = self.parts[0] >= share
        for part in self.parts[1:]:
            passed |= part >= share
        query, candidate = np.nonzero(passed & ~skip)
        scores = sum(part[query, candidate] for part in self.parts).astype(np.int64)
        enough = scores >= cutoffs[query]
        return query[enough], candidate[enough], scores[enough]


def named_scores(met: Iterator[Meeting], k: int, lists: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First phase: query ids, and for each the k highest full scores of candidates that lead a list."""
    for group in by_queries(met):
        best = None
        for query_ids, _, queries, ids, candidates in group:
            scores = BlockPair(queries, candidates, lists).named(k, query_ids[:, None] == ids[None, :])
            best = scores if best is None else np.concatenate([best, scores], axis=1)
            best = np.partition(best, -k, axis=1)[:, -k:] if best.shape[1] > k else best
        yield query_ids, best


def best_entries(met: Iterator[Meeting], k: int, lists: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Second and third phase: query ids, candidate ids and scores of the k best
    entries per query that reach its cutoff, smaller ids first among equal scores."""
    for group in by_queries(met):
        query = found = score = np.empty(0, np.int64)
        raised = None
        for query_ids, cutoffs, queries, ids, candidates in group:
            raised = cutoffs if raised is None else raised
            open_ = np.flatnonzero(highest_scores(queries, candidates) >= raised)
            if not len(open_):
                continue
            pair = BlockPair(queries[open_], candidates, lists)
            row, column, more = pair.resolved(raised[open_], query_ids[open_, None] == ids[None, :])
            query, found, score = (np.concatenate(x) for x in ((query, open_[row]), (found, ids[column]), (score, more)))
            order = np.lexsort((found, -score, query))
            query, found, score = query[order], found[order], score[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            last = place == k - 1
            raised = raised.copy()
            raised[query[last]] = np.maximum(raised[query[last]], score[last])
            query, found, score = query[place < k], found[place < k], score[place < k]
        yield query_ids[query], found, score


def local_scores(met: DataFrame, k: int, lists: int) -> DataFrame:
    """Per task and query, the highest full scores of the candidates that lead a list."""

    def phase(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_ids, scores in named_scores(meetings(batches), k, lists):
            columns = [pa.array(query_ids), pa.array(list(scores), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["query_id", "scores"])

    return met.mapInArrow(phase, "query_id long, scores array<long>")


def safe_cutoffs(scores: DataFrame, k: int) -> DataFrame:
    """The k-th highest score named for each query; without k of them, the lowest number."""
    best = scores.select("query_id", F.explode("scores").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score")))
    return best.withColumn("place", place).where(F.col("place") == k).select("query_id", F.col("score").alias("cutoff"))


def sufficient_entries(met: DataFrame, k: int, lists: int) -> DataFrame:
    """Per task, the best entries that reach the cutoff, at most ``k`` per query."""

    def phase(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in best_entries(meetings(batches), k, lists):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    return met.mapInArrow(phase, "query_id long, vec_id long, score long")


def top_vectors(
    vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, lists: int = LISTS, id_col: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` other vectors with the highest inner product for each row that
    ``is_query`` picks: query_id, rank (from 1), vec_id, score.

    Components are rounded down to multiples of 1/scale and scores are exact
    whole numbers; equal scores go to the smaller id.  A query with fewer
    other vectors gets all of them.  Vectors of different length don't meet, and
    those that are null or hold null or non-finite components take no part.
    Ids are whole numbers, one per vector.  Extra columns are ignored."""
    whole = quantized(vectors, id_col, vector, scale)
    candidates = stored(packed(similar_together(whole), CANDIDATE_BLOCK), "candidate-blocks")
    named = stored(packed(whole.where(F.pmod(F.xxhash64("id"), F.lit(NAMED)) == 0), CANDIDATE_BLOCK), "named-blocks")
    queries = stored(quantized(vectors.where(is_query), id_col, vector, scale), "queries")

    def meet(cutoff: Column, rows: DataFrame, others: DataFrame) -> DataFrame:
        """Every query block with one candidate block after the other; a query's
        cutoff travels as the first number of its vector.  The hint keeps that
        order and needs no broadcast."""
        led = similar_together(rows).select("id", F.concat(F.array(cutoff.cast("long")), "vector").alias("vector"))
        blocks = stored(packed(led, QUERY_BLOCK), "query-blocks").toDF("query_ids", "queries", "query_kind")
        return blocks.crossJoin(others.hint("shuffle_replicate_nl"))

    cutoffs = safe_cutoffs(local_scores(meet(F.lit(0), queries, named), k, lists), k)
    bounded = queries.join(cutoffs, F.col("id") == F.col("query_id"), "left")
    entries = sufficient_entries(meet(F.coalesce("cutoff", F.lit(LOWEST)), bounded, candidates), k, lists)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return entries.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every twentieth one, by id."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_vectors(vectors, F.col("vec_id") % 20 == 0)

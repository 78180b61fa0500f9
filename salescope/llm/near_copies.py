"""Groups of documents with nearly the same shingles, exactly.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold.  The search has three steps.

1. Each distinct set is dealt by hash to slightly more parts than two linked
   sets can differ in, so linked sets have an equal part.  Hashes of parts that
   one set alone has are dropped; what remains joins candidates, and no
   frequent shingle alone does.
   Linked sets share several such parts, so sets with fewer are left out.
2. Each set is searched by one other: of the sets that come first in one of
   its parts, the one that does so most often.
3. Where candidates are then still in several groups, those outside the
   largest group search all of them.

Searches solve the T-occurrence problem on inverted lists with DivideSkip:
short lists are merged with a heap, and what occurs there often enough is
probed for in the long lists by binary search.  Documents with equal sets count
as one throughout, and only links are returned, never all pairs of a group.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.graphs import components
from salescope.llm.tables import Scratch, stored
from salescope.llm.words import mix, slices, text_bytes, window_hashes, word_bounds, word_hashes

PROBED = 16
"""Long lists that are probed at a time."""
GROUP_SHINGLES = 1_000_000
"""Shingles, about, that one search task indexes at a time."""
GROUP_QUERIES = 2000
"""Queries, about, that one search task answers.  The more, the fewer copies of sets are shuffled."""
PRUNINGS = 2
"""Times that sets with too few common parts are taken out, which leaves
others with fewer."""


class Parts:
    """How sets of a size are dealt to parts for a threshold in percent.

    Sizes fall into bands.  A set is dealt in the band of its size and, if a
    larger linked set may lie in the next band, in that one too."""

    def __init__(self, percent: int):
        self.percent = percent
        self.smallest = -(-percent // (100 - percent)) if percent < 100 else 1 << 62
        self.ends = [self.smallest]

    def band(self, size: int) -> int:
        while self.ends[-1] < size:
            end = self.ends[-1]
            self.ends.append(max(end + 1, int(end * (100 / self.percent) ** 2)))
        return int(np.searchsorted(self.ends, size))

    def differing(self, size: int, end: int) -> int:
        """Most shingles that a set of ``size`` has not in common with a linked
        set of at most ``end``."""
        other = min(100 * size // self.percent, end)
        return (size + other) * (100 - self.percent) // (100 + self.percent)

    def counts(self, band: int) -> tuple[int, int]:
        """Parts of a band, and how many told parts two linked sets share at least."""
        while len(self.ends) <= band:
            self.band(self.ends[-1] + 1)
        end = self.ends[band]
        shared = 1 + self.differing(end, end) // 8
        parts = self.differing(end, end) + shared
        empty = parts * math.exp(-end / parts)
        return parts + math.ceil(empty + 4 * math.sqrt(empty)) + 1, shared

    def hashes(self, shingles: np.ndarray) -> np.ndarray:
        """One hash for every told part of a set; the lowest byte is the band's.

        Sets tell of all parts that are not empty.  A set with so many empty
        ones that it could have too few told parts in common with a linked set
        tells of these as well; if only one of two linked sets does, they have
        enough of the others."""
        size = len(shingles)
        if size < self.smallest:
            return np.zeros(0, np.uint64)
        band, found = self.band(size), []
        bands = [band] if 100 * size // self.percent <= self.ends[band] else [band, band + 1]
        scrambled = mix(shingles + np.uint64(1))
        for band in bands:
            parts, shared = self.counts(band)
            place = (scrambled % np.uint64(parts)).astype(np.int64)
            sums = np.zeros(parts, np.uint64)
            np.add.at(sums, place, shingles)
            filled = np.bincount(place, minlength=parts) > 0
            names = mix(sums + mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 32)))
            names = (names & ~np.uint64(255)) | np.uint64(min(band, 255))
            told = int(filled.sum()) - self.differing(size, self.ends[band])
            found.append(names[filled] if told >= shared else names)
        return np.concatenate(found)


def shingle_sets(texts: pa.StringArray, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text.  A text with fewer
    words has its whole sequence as one; one without words has none."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_bounds(data, offsets)
    hashes = word_hashes(data, starts, ends, fold=True)
    for a, b in zip(first[:-1], first[1:]):
        yield np.unique(window_hashes(hashes[a:b], max(1, min(words, b - a))))


def set_name(shingles: np.ndarray) -> int | None:
    """A 64-bit name of a set; equal sets share it."""
    if not len(shingles):
        return None
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0].astype(np.int64))


class InvertedLists:
    """For every shingle, the sorted places of the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        self.count = len(sets)
        self.sizes = np.array([len(s) for s in sets], np.int64)
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self.places = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.shingles, self.starts = np.unique(shingles[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(shingles))
        # List and place in one sorted number, to probe many lists in one binary search.
        self.entries = np.repeat(np.arange(len(self.starts)), self.ends - self.starts) * self.count + self.places

    def search(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Places of all sets linked with the query.

        A linked set lies in at least ``least`` lists, so all but the
        ``least - 1`` longest lists must name it.  These are few and short, and
        go through the heap; the long ones are only probed for what it gives,
        the shortest first, and a set goes once it has missed too many."""
        at = np.minimum(np.searchsorted(self.shingles, query), len(self.shingles) - 1)
        lists = at[self.shingles[at] == query]
        least = max(1, -(-percent * len(query) // 100))
        if len(lists) < least:
            return np.zeros(0, np.int64)
        lists = lists[np.argsort(self.ends[lists] - self.starts[lists], kind="stable")]
        short, long = lists[: len(lists) - least + 1], lists[len(lists) - least + 1 :]
        merged = groupby(heapq.merge(*(self.places[self.starts[i] : self.ends[i]].tolist() for i in short)))
        found = np.array([(place, sum(1 for _ in hits)) for place, hits in merged], np.int64).reshape(-1, 2)
        places, overlap = found[:, 0], found[:, 1]
        # 100 * overlap >= percent * union, solved for the overlap.
        wanted = -(-percent * (len(query) + self.sizes[places]) // (100 + percent))
        for i in range(0, len(long) + 1, PROBED):
            open_ = overlap + len(long) - i >= wanted
            places, overlap, wanted = places[open_], overlap[open_], wanted[open_]
            keys = np.sort(long[i : i + PROBED])[:, None] * self.count + places
            probe = np.minimum(np.searchsorted(self.entries, keys), len(self.entries) - 1)
            overlap = overlap + np.count_nonzero(self.entries[probe] == keys, axis=0)
        return places[overlap >= wanted]


def spanning(links: Iterator[tuple[int, np.ndarray]]) -> list[tuple[int, int]]:
    """Links that connect the same names as those given, one fewer than each
    connected group has names."""
    roots: dict[int, int] = {}

    def root(name: int) -> int:
        roots.setdefault(name, name)
        while roots[name] != name:
            roots[name] = name = roots[roots[name]]
        return name

    for name, others in links:
        own = root(name)
        for other in others.tolist():
            if (far := root(other)) != own:
                roots[far] = own
    return [(name, root(name)) for name in list(roots) if root(name) != name]


def search_groups(scratch: Scratch, indexed: DataFrame, queries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect queries with the indexed sets they are linked
    with, group by group.

    ``indexed`` and ``queries`` are (group, name).  A large group is cut into
    chunks of indexed shingles and turns of queries; every turn visits every
    chunk in a task of its own."""
    sized = indexed.join(sets.select("name", "size"), "name").groupBy("group").agg(F.ceil(F.sum("size") / GROUP_SHINGLES).cast("int").alias("chunks"))
    asked = queries.groupBy("group").agg(F.ceil(F.count("*") / GROUP_QUERIES).cast("int").alias("turns"))
    cuts = scratch.keep(sized.join(asked, "group"))

    def place(rows: DataFrame, own: str, visited: str, asks: bool) -> DataFrame:
        there = F.explode(F.sequence(F.lit(0), F.col(f"{visited}s") - 1)).alias(visited)
        placed = rows.join(cuts, "group").select("group", F.pmod(F.hash("name"), f"{own}s").alias(own), there, "name", F.lit(asks).alias("asks"))
        return placed.select("group", "chunk", "turn", "name", "asks")

    def search(table: pa.Table) -> pa.Table:
        names = table["name"].to_numpy()
        asks = table["asks"].to_numpy()
        members = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
        held = np.flatnonzero(~asks)
        links: list[tuple[int, int]] = []
        if len(held):
            lists = InvertedLists([members[i] for i in held])
            asked = np.flatnonzero(asks)
            links = spanning((int(names[i]), names[held[lists.search(members[i], percent)]]) for i in asked)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    rows = place(indexed, "chunk", "turn", False).unionAll(place(queries, "turn", "chunk", True)).join(sets.select("name", "shingles"), "name")
    return scratch.keep(rows.groupBy("group", "chunk", "turn").applyInArrow(search, "a long, b long"))


def dealt_parts(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(part, name) of all parts of every set of shingles.

    A task tells of equal sets once, so a text with very many copies gives few rows."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt, told = Parts(percent), set()
        for batch in slices(batches):
            for_names = {}
            for shingles in shingle_sets(batch.column(0), words):
                name = set_name(shingles)
                if name is not None and name not in told:
                    told.add(name)
                    for_names[name] = dealt.hashes(shingles).view(np.int64)
            names = np.repeat(np.array(list(for_names), np.int64), [len(parts) for parts in for_names.values()])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([names[:0], *for_names.values()])), pa.array(names)], names=["part", "name"])

    return docs.select("text").mapInArrow(deal, "part long, name long")


def shared_by_several(parts: DataFrame) -> DataFrame:
    """The distinct (part, name) of parts that more than one set has.

    All steps need rows of a part together, so the rows are shuffled once."""
    same = Window.partitionBy("part")
    told = parts.select("part", "name", F.min("name").over(same).alias("first"), F.max("name").over(same).alias("last"))
    return told.where("first < last").select("part", "name").distinct()


def shared_parts(scratch: Scratch, parts: DataFrame, percent: int) -> DataFrame:
    """(part, name) of the parts by which sets may be linked: those that more
    than one set has, and of these only sets with enough in one band."""
    dealt = Parts(percent)
    enough = F.array(*[F.lit(min(dealt.counts(band)[1], 2**31 - 1)) for band in range(255)])
    for _ in range(PRUNINGS):
        common = scratch.keep(shared_by_several(parts).withColumn("band", (F.col("part").bitwiseAND(255)).cast("int")))
        # The last band number stands for all larger sets, whose parts are not counted.
        able = common.groupBy("name", "band").agg(F.count("*").alias("n")).where((F.col("band") == 255) | (F.col("n") >= F.get(enough, F.col("band"))))
        parts = scratch.keep(common.join(able.select("name", "band"), ["name", "band"]).select("part", "name"))
        scratch.drop(common)
    return parts


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of every document, linked by shingles of ``words`` words at a
    Jaccard similarity of ``percent`` or more.

    Returns ``id_col``, n_shingles (distinct) and component_id, the smallest id
    that links lead to, the document's own included.  A-Z count as a-z.  Texts
    that are null or have no word have no shingles and stay alone, as does
    everything in a table without similar texts.  Repeated rows each get the
    same group.  Ids are of any type that can be ordered; a text that only rows
    without an id have is linked with equal texts alone.  Other columns are
    ignored.

    Groups are complete, but links are not counted: a search returns only as
    many as connect what it found."""
    kind = docs.schema[id_col].dataType.simpleString()
    picked = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch.column(1), words))
            columns = [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_name(s) for s in sets], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "name"])

    with Scratch(docs.sparkSession, "near-copies") as scratch:
        named = scratch.keep(picked.mapInArrow(describe, f"id {kind}, n_shingles long, name long"))
        # Parts take more room than the texts, so they are dealt again rather than kept.
        shared = shared_parts(scratch, dealt_parts(picked, words, percent), percent)
        first = shared.groupBy("part").agg(F.min("name").alias("group"), F.max("name").alias("last")).where("group < last").select("part", "group")
        near = scratch.keep(shared.join(first, "part").where("name != group").groupBy("group", "name").agg(F.count("*").alias("parts")))
        sets = scratch.keep(candidate_sets(picked, named, near, words))
        best = near.groupBy("name").agg(F.max(F.struct("parts", "group"))["group"].alias("group")).select("group", "name")
        links = search_groups(scratch, best, best.select("group", F.col("group").alias("name")).distinct(), sets, percent)
        groups = components(links.unionAll(remaining_links(scratch, near, links, sets, percent))).withColumnRenamed("node", "name")
        found = named.where("name is not null").groupBy("name").agg(F.min("id").alias("first_id")).join(groups, "name", "left")
        found = scratch.keep(found.select("name", F.coalesce("component", "name").alias("component"), "first_id"))
        lowest = found.groupBy("component").agg(F.min("first_id").alias("component_id"))
        labels = found.join(lowest, "component").select("name", "component_id")
        labelled = named.join(labels, "name", "left")
        return stored(labelled.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")), "near-copy-groups")


def candidate_sets(docs: DataFrame, named: DataFrame, near: DataFrame, words: int) -> DataFrame:
    """name, size and shingles of every candidate set, from one document that has it."""
    wanted = near.select("name").unionAll(near.select("group")).distinct()
    chosen = named.groupBy("name").agg(F.min("id").alias("id")).join(wanted, "name")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch.column(1), words))
            columns = [pa.array([set_name(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets])]
            yield pa.RecordBatch.from_arrays(columns, names=["name", "size", "shingles"])

    # Rows that repeat an id may hold other texts as well, whose sets no one asks for.
    found = docs.join(chosen.select("id"), "id", "left_semi").mapInArrow(collect, "name long, size long, shingles binary")
    return found.join(wanted, "name", "left_semi").dropDuplicates(["name"])


def remaining_links(scratch: Scratch, near: DataFrame, links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between candidates that the first search left in different groups.

    A zone is what shared parts connect.  In zones with several groups, every
    set outside the largest group searches the whole zone."""
    zones = components(near.select(F.col("group").alias("a"), F.col("name").alias("b"))).withColumnRenamed("component", "zone")
    placed = scratch.keep(zones.join(components(links), "node", "left").select("zone", F.col("node").alias("name"), F.coalesce("component", "node").alias("component")))
    sizes = placed.groupBy("zone", "component").agg(F.count("*").alias("members"))
    open_zones = (
        sizes.groupBy("zone")
        .agg(F.max(F.struct("members", "component"))["component"].alias("largest"), F.sum("members").alias("members"), F.count("*").alias("groups"))
        # Two sets in a zone have been compared already.
        .where("groups > 1 and members > 2")
    )
    left = scratch.keep(placed.join(open_zones.select("zone", "largest"), "zone")).withColumnRenamed("zone", "group")
    return search_groups(scratch, left.select("group", "name"), left.where("component != largest").select("group", "name"), sets, percent)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` that share at least 90% of their three-word shingles."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=90)

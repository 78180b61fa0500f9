"""Token ids in shard files that can be searched without unpacking them.

A shard holds the ids of consecutive documents as a wavelet matrix: one plane
of bits per binary digit of the ids, highest first, each plane in the order
that the planes above leave (zeros before ones).  With counts of ones up to
any place (rank) and their inverse (select), the planes answer which token
stands at a place, how often a token occurs before it and where its
occurrences are.  Ones are counted once, when a shard is written, and stored
for every block of a plane.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.encoding import load_word_encoder
from salescope.llm.tables import Scratch, tidy_shuffles
from salescope.llm.words import slices
from salescope.sources.storage import run_path

SHARD_TOKENS = 4_000_000
"""Tokens after which a shard is closed."""
SLICE_BYTES = 8 << 20
"""Bytes of text, about, encoded at a time: the larger, the fewer words are looked up again."""
BLOCK = 64
"""Bytes of a plane between two stored counts of ones."""
SHARD_SCHEMA = (
    "shard string, first_id {id}, doc_ids array<{id}>, sizes array<long>, n_tokens long, zeros array<long>, planes array<binary>, ones array<binary>"
)


class WaveletMatrix:
    """Bit planes of a sequence of non-negative integers.

    ``ones`` holds for every plane the ones before each block of BLOCK bytes."""

    def __init__(self, planes: list[np.ndarray], zeros: list[int], length: int, ones: list[np.ndarray] | None = None):
        self.planes, self.zeros, self.length = planes, zeros, length
        self.ones = [self.count_ones(plane) for plane in planes] if ones is None else ones

    @staticmethod
    def count_ones(plane: np.ndarray) -> np.ndarray:
        counts = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), BLOCK), dtype=np.int32) if len(plane) else []
        return np.append(0, np.cumsum(counts, dtype=np.int32)).astype(np.int32)

    def bits(self, level: int, blocks: np.ndarray) -> np.ndarray:
        """The bits of some blocks of a plane, one row each, zeros past the end."""
        plane = self.planes[level]
        at = blocks[:, None] * BLOCK + np.arange(BLOCK)
        return np.unpackbits(np.where(at < len(plane), plane[np.minimum(at, len(plane) - 1)], 0).astype(np.uint8), axis=1)

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(values.max(initial=0)).bit_length())
        left = values.astype(np.uint16 if bits <= 16 else np.uint32)
        planes, zeros = [], []
        for digit in reversed(range(bits)):
            ones = (left & left.dtype.type(1 << digit)) != 0
            planes.append(np.packbits(ones))
            below = left[~ones]
            zeros.append(len(below))
            left = np.concatenate((below, left[ones]))
        return cls(planes, zeros, len(values))

    def values(self) -> np.ndarray:
        """The whole sequence, undoing the planes from the lowest up."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        out = np.zeros(self.length, kind)
        for digit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.length).view(bool)
            above = np.empty_like(out)
            above[~ones] = out[:zeros]
            above[ones] = out[zeros:] | kind(1 << digit)
            out = above
        return out

    def rank(self, level: int, place: int) -> int:
        """Ones of a plane before a place."""
        block, rest = divmod(place, 8 * BLOCK)
        start = block * BLOCK
        whole = np.bitwise_count(self.planes[level][start : start + rest // 8]).sum(dtype=np.int64)
        part = int(self.planes[level][start + rest // 8]) >> (8 - rest % 8) if rest % 8 else 0
        return int(self.ones[level][block] + whole) + part.bit_count()

    def select(self, level: int, one: bool, orders: np.ndarray) -> np.ndarray:
        """Places of the ones or zeros of a plane with the given orders (from 0)."""
        before = self.ones[level].astype(np.int64)
        if not one:
            before = np.arange(len(before)) * (8 * BLOCK) - before
        places = np.empty(len(orders), np.int64)
        for start in range(0, len(orders), 10_000):
            some = orders[start : start + 10_000]
            blocks = np.searchsorted(before, some, "right") - 1
            bits = self.bits(level, blocks) == one
            reached = np.cumsum(bits, axis=1, dtype=np.int32) > (some - before[blocks])[:, None]
            places[start : start + 10_000] = blocks * (8 * BLOCK) + reached.argmax(axis=1)
        return places

    def token(self, place: int) -> int:
        """The value at a place."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            ones = self.rank(level, place)
            one = self.rank(level, place + 1) > ones
            place = zeros + ones if one else place - ones
            value = 2 * value + one
        return value

    def span(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a value before ``end`` stand below the lowest plane."""
        start = 0
        if value >> len(self.planes):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            ones = self.rank(level, start), self.rank(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = zeros + ones[0], zeros + ones[1]
            else:
                start, end = start - ones[0], end - ones[1]
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of a value, before ``end`` if given."""
        start, stop = self.span(value, self.length if end is None else end)
        return stop - start

    def places(self, value: int) -> np.ndarray:
        """Places of all occurrences of a value, in order."""
        found = np.arange(*self.span(value, self.length))
        for level in reversed(range(len(self.planes))):
            one = bool(value >> (len(self.planes) - 1 - level) & 1)
            found = self.select(level, one, found - self.zeros[level] if one else found)
        return found


def with_end(ids: np.ndarray, sizes: np.ndarray, end_id: int) -> np.ndarray:
    """Append ``end_id`` to every document."""
    out = np.full(len(ids) + len(sizes), end_id, ids.dtype)
    out[np.arange(len(ids)) + np.repeat(np.arange(len(sizes)), sizes)] = ids
    return out


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """id, width and tokens: the ids of each document, ``end_id`` last, as
    little-endian integers of ``width`` bytes."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_word_encoder(tokenizer_file)
        for batch in slices(batches, most=SLICE_BYTES):
            ids, counts = encoder(batch.column(1))
            ids = with_end(ids, counts, end_id)
            width = 2 if ids.max(initial=0) < 1 << 16 else 4
            ends = np.append(0, np.cumsum(counts + 1)) * width
            tokens = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype(f"<u{width}"))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.full(len(counts), width, np.int32)), tokens.cast(pa.binary())], names=["id", "width", "tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInArrow(encode, f"id {kind}, width int, tokens binary")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text: str = "text") -> None:
    """Encode all documents and write their ids to a folder of shard files.

    Documents are encoded where they lie; only ids are then dealt to tasks by
    ranges of ``id_col`` and sorted there, so shards follow each other in
    ascending order; each document ends with ``end_id``.  A null text is
    encoded as an empty one, repeated rows are all written, and other columns
    are ignored."""
    kind = docs.schema[id_col].dataType.simpleString()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids: list = []
        parts: list[np.ndarray] = []
        held = 0

        def close() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(parts))
            ids = pa.array(doc_ids, batch.schema.field(0).type)
            columns = [
                [uuid.uuid4().hex],
                ids.slice(0, 1),
                pa.ListArray.from_arrays([0, len(ids)], ids),
                [[len(part) for part in parts]],
                [matrix.length],
                [matrix.zeros],
                [[plane.tobytes() for plane in matrix.planes]],
                [[ones.astype("<i4").tobytes() for ones in matrix.ones]],
            ]
            doc_ids.clear()
            parts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c) if isinstance(c, list) else c for c in columns],
                names=["shard", "first_id", "doc_ids", "sizes", "n_tokens", "zeros", "planes", "ones"],
            )

        for batch in batches:
            for doc_id, width, tokens in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                doc_ids.append(doc_id)
                # A copy, so that no batch stays in memory for one document of it.
                parts.append(np.frombuffer(tokens.as_buffer(), f"<u{width}").copy())
                held += len(parts[-1])
                if held >= SHARD_TOKENS:
                    yield close()
                    held = 0
        if parts:
            yield close()

    with Scratch(docs.sparkSession, "encoded-documents") as scratch:
        # Written first, as dealing by ranges looks at the rows twice.
        encoded = scratch.keep(encode_documents(docs, tokenizer_file, end_id, id_col, text))
        with tidy_shuffles(docs.sparkSession):
            encoded.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(shards, SHARD_SCHEMA.format(id=kind)).write.parquet(path)


def open_shard(batch: pa.RecordBatch, row: int) -> WaveletMatrix:
    """The matrix of one row of (n_tokens, zeros, planes, ones), read in place."""
    length, zeros, planes, ones = (batch.column(name)[row] for name in ("n_tokens", "zeros", "planes", "ones"))
    return WaveletMatrix(
        [np.frombuffer(p.as_buffer(), np.uint8) for p in planes], zeros.as_py(), length.as_py(), [np.frombuffer(o.as_buffer(), "<i4") for o in ones]
    )


def count_tokens(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """How often each of some token ids occurs in a folder of shard files:
    token and occurrences.  No shard is unpacked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                matrix = open_shard(batch, row)
                yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.int64()), pa.array([matrix.count(t) for t in tokens], pa.int64())], names=["token", "n"])

    counted = spark.read.parquet(path).select("n_tokens", "zeros", "planes", "ones").mapInArrow(count, "token long, n long")
    return counted.groupBy("token").agg(F.sum("n").alias("occurrences"))


def find_token(spark: SparkSession, path: str, token: int, id_col: str = "doc_id") -> DataFrame:
    """Every occurrence of a token id in a folder of shard files: ``id_col`` and
    place (from 0, inside the document).  No shard is unpacked."""
    shards = spark.read.parquet(path)
    kind = shards.schema["first_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                places = open_shard(batch, row).places(token)
                ends = np.cumsum(batch.column("sizes")[row].values.to_numpy())
                owner = np.searchsorted(ends, places, "right")
                starts = np.append(0, ends)[owner]
                yield pa.RecordBatch.from_arrays([batch.column("doc_ids")[row].values.take(pa.array(owner)), pa.array(places - starts)], names=["id", "place"])

    packed = shards.select("doc_ids", "sizes", "n_tokens", "zeros", "planes", "ones")
    return packed.mapInArrow(find, f"id {kind}, place long").withColumnRenamed("id", id_col)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """The documents of a folder of shard files: ``id_col``, start (tokens of
    all documents before), n_tokens, ids_crc32 (of the ids as little-endian
    32-bit integers) and, unless left out, ids."""
    shards = spark.read.parquet(path)
    kind = shards.schema["first_id"].dataType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, doc_ids, sizes = (batch.column(c)[row] for c in range(3))
                values = open_shard(batch, row).values().astype("<u4")
                ends = np.cumsum(sizes.values.to_numpy())
                starts = np.append(0, ends[:-1])
                sums = [zlib.crc32(values[a:b]) for a, b in zip(starts, ends)]
                columns = [pa.array([shard.as_py()] * len(ends)), doc_ids.values, pa.array(starts), sizes.values, pa.array(sums, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(np.append(starts, ends[-1]).astype(np.int32), pa.array(values.view(np.int32))))
                names = ["shard", "id", "inside", "n_tokens", "ids_crc32", "ids"]
                yield pa.RecordBatch.from_arrays(columns, names=names[: len(columns)])

    packed = shards.select("shard", "doc_ids", "sizes", "n_tokens", "zeros", "planes", "ones")
    schema = f"shard string, id {kind}, inside long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    order = Window.orderBy("first_id", "shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before"))
    found = packed.mapInArrow(documents, schema).join(offsets, "shard")
    start = (F.col("before") + F.col("inside")).alias("start")
    return found.select(F.col("id").alias(id_col), start, "n_tokens", "ids_crc32", *(["ids"] if with_ids else []))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of ``documents`` to shard files and read them back:
    place, number and checksum of every document's ids."""
    path = run_path(spark, "llm", "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer, end_id=2)
    return read_token_files(spark, path, with_ids=False)

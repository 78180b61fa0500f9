"""Which tokens of two tokenizers cover the same text.

The first is a byte-level ``tokenizers`` file, the second a sentencepiece model
with byte fallback.  Both see a text with one space put in front.  Where tokens
of both end at the same byte, the text is cut; what lies between two cuts is a
group.  The libraries' offsets give the cuts of plain text.  They are
too coarse for characters of several bytes that a tokenizer splits; there, the
bytes that the tokens stand for decide.

Neither tokenizer joins a word with a space after it, so texts fall apart before
such spaces, and every distinct part is aligned once per worker.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.encoding import KNOWN_BYTES, KNOWN_WORDS, Coded, flat, gather, once_per_worker
from salescope.llm.tables import stored
from salescope.llm.words import slices, text_bytes

CUT = "\x00"
SLICE_BYTES = 2 << 20
"""Bytes of text, about, aligned at a time: the larger, the fewer parts are aligned again."""


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with: printable
    Latin-1 characters stand for themselves, the others for 256 and up."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


BLOCK_PARTS = 10_000
"""Parts that the libraries encode at a time; what they return is large."""


class Spelling:
    """The bytes that the tokens of a vocabulary stand for, by id."""

    def __init__(self, tokens: list[bytes]):
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array(list(map(len, tokens)), np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def write(self, ids: np.ndarray) -> np.ndarray:
        return gather(self.starts[ids], self.sizes[ids], self.data)

    def gives_back(self, coded: Coded, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Which parts, given end to end, their tokens spell byte for byte."""
        starts, counts, ids = coded
        ends = np.append(0, np.cumsum(self.sizes[ids]))
        sizes = ends[starts + counts] - ends[starts]
        right = sizes == np.diff(bounds)
        at = np.flatnonzero(right)
        differs = gather(ends[starts[at]], sizes[at], self.write(ids)) != gather(bounds[at], sizes[at], data)
        right[np.repeat(at, sizes[at])[differs]] = False
        return right


class Aligner:
    """Aligns texts part by part and remembers frequent parts.

    Aligned parts are rows of a table: part, tokens of both kinds (-1 if a
    tokenizer does not give the part's bytes back), groups, the groups as text
    with ``;`` after each, and for every link ``a * pieces + b``."""

    def __init__(self, byte_file: str, piece_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True
        letters, vocabulary = byte_letters(), self.a.get_vocab()
        tokens = [b""] * (1 + max(vocabulary.values()))
        for token, i in vocabulary.items():
            tokens[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.b = SentencePieceProcessor(model_file=piece_file)
        self.size_b = self.b.get_piece_size()
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.size_b)]
        self.bytes_a = Spelling(tokens)
        self.bytes_b = Spelling([bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces])
        self.names = Spelling([b"%d," % i for i in range(max(self.size_b, len(tokens)))])
        self.known = self.align(pa.array([], pa.string()))

    def align(self, parts: pa.StringArray) -> pa.Table:
        """Align distinct parts, each with a leading space."""
        texts, (data, bounds) = parts.to_pylist(), text_bytes(parts)
        coded_a = flat([e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)])
        coded_b = flat(self.b.encode([text[1:] for text in texts], num_threads=1))
        right = self.bytes_a.gives_back(coded_a, data, bounds) & self.bytes_b.gives_back(coded_b, data, bounds)
        (ids_a, sizes_a), (ids_b, sizes_b) = ((gather(starts[right], sizes[right], ids), sizes * right) for starts, sizes, ids in (coded_a, coded_b))

        # Both lists of tokens spell the same bytes now.  They are cut wherever tokens
        # of both end together.  Every token has a byte at least, so a cut links one pair.
        ends_a, ends_b = np.cumsum(self.bytes_a.sizes[ids_a]), np.cumsum(self.bytes_b.sizes[ids_b])
        cut_a, cut_b = np.isin(ends_a, ends_b, assume_unique=True), np.isin(ends_b, ends_a, assume_unique=True)
        last_a, last_b = np.flatnonzero(cut_a), np.flatnonzero(cut_b)
        links = ids_a[last_a].astype(np.int64) * self.size_b + ids_b[last_b]
        groups = np.diff(np.append(0, np.cumsum(cut_a))[np.append(0, np.cumsum(sizes_a))])

        # A group's tokens of the first kind stand before those of the second.
        at_a = np.arange(len(ids_a)) + np.append(0, last_b + 1)[np.cumsum(cut_a) - cut_a]
        at_b = np.arange(len(ids_b)) + (last_a + 1)[np.cumsum(cut_b) - cut_b]
        ids = np.empty(len(ids_a) + len(ids_b), np.int64)
        ids[at_a], ids[at_b] = ids_a, ids_b
        written, ends = self.names.write(ids), np.append(0, np.cumsum(self.names.sizes[ids]))
        written[ends[at_a[last_a] + 1] - 1], written[ends[at_b[last_b] + 1] - 1] = ord("|"), ord(";")
        text_ends = ends[np.append(0, np.cumsum(sizes_a + sizes_b))].astype(np.int32)
        return pa.table(
            {
                "part": parts,
                "n_a": np.where(right, sizes_a, -1),
                "n_b": sizes_b,
                "n_groups": groups,
                "groups": pa.StringArray.from_buffers(len(parts), pa.py_buffer(text_ends), pa.py_buffer(written)),
                "links": pa.ListArray.from_arrays(np.append(0, np.cumsum(groups)).astype(np.int32), links),
            }
        )

    def look_up(self, parts: pa.StringArray) -> pa.Table:
        """Distinct parts, aligned, in their order."""
        at = pc.index_in(parts, self.known["part"].combine_chunks())
        new = parts.filter(at.is_null())
        added = pa.concat_tables([self.known, *(self.align(new.slice(start, BLOCK_PARTS)) for start in range(0, len(new), BLOCK_PARTS))]).combine_chunks()
        at = at.fill_null(-1).to_numpy().copy()
        at[at < 0] = len(self.known) + np.arange(len(new))
        if len(self.known) < KNOWN_WORDS // 2 and self.known["part"].nbytes < KNOWN_BYTES:
            self.known = added
        return added.take(pa.array(at))

    def __call__(self, texts: pa.StringArray) -> tuple[np.ndarray, pa.StringArray, pa.ListArray]:
        """For every text: token counts of both kinds and groups as one row of
        numbers, the groups as text, and the links."""
        cut = split_parts(texts)
        coded = cut.flatten().dictionary_encode()
        aligned = self.look_up(coded.dictionary).combine_chunks()
        places, sizes = coded.indices.to_numpy(), np.diff(cut.offsets.to_numpy())
        counts = np.column_stack([aligned[name].to_numpy() for name in ("n_a", "n_b", "n_groups")])[places]
        ends = np.append(0, np.cumsum(sizes))
        failed = np.diff(np.append(0, np.cumsum(counts[:, 0] < 0))[ends]) > 0
        kept = ~failed & (pc.binary_length(texts).to_numpy() > 0)
        totals = np.diff(np.vstack([np.zeros((1, 3), np.int64), np.cumsum(counts, axis=0)])[ends], axis=0) * kept[:, None]
        held = aligned.select(["groups", "links"]).take(pa.array(places[np.repeat(kept, sizes)])).combine_chunks()
        lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes * kept)).astype(np.int32), held["groups"].combine_chunks())
        links = pa.ListArray.from_arrays(np.append(0, np.cumsum(totals[:, 2])).astype(np.int32), held["links"].combine_chunks().flatten())
        return totals, pc.ascii_rtrim(pc.binary_join(lists, ""), ";"), links


def split_parts(texts: pa.StringArray) -> pa.ListArray:
    """Texts with a space put first, cut before spaces that follow a letter,
    number, mark or symbol.  A text that holds the cut mark stays whole."""
    led = pc.binary_join_element_wise("", texts, " ")
    marked = pc.replace_substring_regex(led, r"([\p{L}\p{M}\p{N}\p{P}\p{S}]) ", "\\1" + CUT + " ")
    # A lone space at the end is no part, as sentencepiece puts none before an empty text.
    marked = pc.replace_substring_regex(marked, CUT + r" \z", " ")
    whole = pc.match_substring(texts, CUT)
    if not pc.any(whole).as_py():
        return pc.split_pattern(marked, CUT)
    lists = [[text] if kept else text.split(CUT) for text, kept in zip(pc.if_else(whole, led, marked).to_pylist(), whole.to_pylist())]
    return pa.array(lists, pa.list_(pa.string()))


def align_documents(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The alignment of every document: ``id_col``, n_a, n_b, n_groups, n_links,
    groups (``a1,a2|b1;a3|b2,b3``, ids in order) and links (one 64-bit number
    ``a * pieces + b`` each).

    Null and empty texts, and those that a tokenizer does not give back
    unchanged, have no tokens.  Repeated rows all stay, texts of any length are
    aligned whole, and other columns are ignored."""
    kind = docs.schema[id_col].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = once_per_worker(f"links of {byte_file} and {piece_file}", lambda: Aligner(byte_file, piece_file))
        for batch in slices(batches, most=SLICE_BYTES):
            totals, groups, links = aligner(batch.column(1))
            columns = [pa.array(column) for column in (*np.ascontiguousarray(totals.T), totals[:, 2].copy())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, groups, links], names=["id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    picked = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    return picked.mapInArrow(align, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>").withColumnRenamed("id", id_col)


def link_counts(aligned: DataFrame) -> DataFrame:
    """link and count: how many links of the corpus join each pair of ids.

    Tokens that end together are suffixes of one another, so the vocabularies
    bound the number of pairs, whatever the size of the corpus."""
    return aligned.select(F.explode("links").alias("link")).groupBy("link").count()


def score_links(aligned: DataFrame, pieces: int, row: str = "doc_id") -> DataFrame:
    """Add to every aligned document n_best, its links whose pair is the
    commonest of the second id in the corpus (ties included), and count_sum, the
    sum of its links' counts.  ``pieces`` is the size of the second vocabulary,
    and ``row`` names a column without repeated values."""
    same_piece = Window.partitionBy(F.col("link") % pieces)
    counts = link_counts(aligned).withColumn("best", (F.col("count") == F.max("count").over(same_piece)).cast("long"))
    links = aligned.select(row, F.explode("links").alias("link")).join(F.broadcast(counts), "link")
    sums = links.groupBy(row).agg(F.sum("best").alias("n_best"), F.sum("count").alias("count_sum"))
    return aligned.drop("links").join(sums, row, "left").fillna(0, ["n_best", "count_sum"])


def document_token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align both tokenizers over every row of ``documents``."""
    from sentencepiece import SentencePieceProcessor

    byte_file, piece_file = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = align_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), byte_file, piece_file)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = stored(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links", F.monotonically_increasing_id().alias("row")), "token-links")
    scored = score_links(aligned, SentencePieceProcessor(model_file=piece_file).get_piece_size(), "row")
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

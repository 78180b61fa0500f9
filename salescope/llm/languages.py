"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One linear classifier per bit, over
counts of hashed byte n-grams, separates the languages with a one from those
with a zero; decoding picks the language whose codeword costs least, each bit
weighing as much as its classifier is sure.  As codewords differ in many bits,
single classifiers may err.  A small lead of the best codeword over the second
marks an ambiguous text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.words import slices, text_bytes

BUCKETS = 1 << 14
TRAINING_ROWS = 20_000
"""Labelled documents, about, that the classifiers learn from."""
AMBIGUOUS = 0.6
"""Texts whose best language scores lower are flagged."""
SHARPNESS = 8.0
"""A bit's margin is this many times the mean log-odds of the text's n-grams,
whatever the length: a text in two languages stays unsure."""
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codewords: np.ndarray
    """Languages by bits, of -1 and 1."""
    weights: np.ndarray
    """Bits by n-gram buckets: what one n-gram adds to a bit's log-odds."""


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 per language, any two differing in about half of
    the columns.

    Up to seven languages get every way of parting them in two.  More get the
    rows of a Hadamard matrix, whose first column is equal for all and left out."""
    if languages <= 7:
        ways = np.arange(max(0, 2 ** (languages - 1) - 1))
        bits = [np.ones(len(ways), np.int64), *[2 * (ways >> i & 1) - 1 for i in range(languages - 1)]]
        return np.array(bits[:languages]).reshape(languages, len(ways))
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < languages:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[:languages, 1:]


def ngram_counts(texts: pa.StringArray) -> np.ndarray:
    """Texts by buckets: how often each text has byte pairs and triples that
    hash there.  Case is folded, and every run of other bytes than letters
    counts as one space."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    kept = letter | np.append(True, letter[:-1])[: len(data)]
    data = np.where(letter, data, 0x20)[kept].astype(np.uint32)
    offsets = np.append(0, np.cumsum(kept))[offsets]
    pairs = data[:-1] * np.uint32(0x9E3779B1) + data[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + data[2:] * np.uint32(0x27D4EB2F)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        for grams, size in ((pairs, 2), (triples, 3)):
            if end - start >= size:
                out[i] += np.bincount(grams[start : end - size + 1] >> shift, minlength=BUCKETS)
    return out


SLICE_ROWS = 500
"""Texts scored at a time; each takes a row of n-gram counts, however short it is."""


def has_letter(texts: pa.StringArray) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)


def train_languages(labelled: DataFrame, rows: int = TRAINING_ROWS, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit the bit classifiers on at most about ``rows`` of the labelled documents,
    dealt evenly to the languages, so that rare ones keep theirs.

    Tasks add up n-gram counts by language; one row of counts per language and
    task comes back, so what the driver holds depends on the number of
    languages alone.  Every document counts with its n-gram shares, so long
    ones don't outweigh others.  Rows without a language or text are skipped."""
    labelled = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy(F.col(lang).alias("lang")).count().collect()}
    shares = {name: min(1.0, rows / len(counts) / count) for name, count in counts.items()}
    sample = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    sample = sample.sampleBy("lang", shares, seed=5) if shares else sample

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in slices(batches, most=1 << 19, rows=SLICE_ROWS):
            counts = ngram_counts(batch.column(0))
            counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
            langs = np.array(batch.column(1).to_pylist(), object)
            for name in set(langs):
                sums[name] = sums.get(name, 0) + counts[langs == name].sum(axis=0, dtype=np.float64)
        for name, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [name], "bucket": [np.arange(BUCKETS, dtype=np.int32)], "weight": [total]})

    parts = sample.mapInArrow(add_up, "lang string, bucket array<int>, weight array<double>")
    cells = parts.select("lang", F.explode(F.arrays_zip("bucket", "weight")).alias("cell"))
    sums = cells.groupBy("lang", "cell.bucket").agg(F.sum("cell.weight").alias("weight"))
    by_language = sums.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("bucket", "weight"))).alias("cells")).orderBy("lang").collect()
    languages = [r["lang"] for r in by_language]
    shares = np.array([[c["weight"] for c in r["cells"]] for r in by_language]).reshape(-1, BUCKETS)
    shares = shares / np.maximum(shares.sum(axis=1, keepdims=True), 1e-12) + 1e-6
    codes = codewords(len(languages))
    weights = np.zeros((codes.shape[1], BUCKETS))
    for bit, column in enumerate(codes.T):
        if (column == 1).any() and (column == -1).any():
            weights[bit] = np.log(shares[column == 1].mean(axis=0)) - np.log(shares[column == -1].mean(axis=0))
    return LanguageModel(languages, codes, weights.astype(np.float32))


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best language of each row of bit margins, and its score from 0 to 1.

    A codeword costs the logistic loss of every bit's margin against its own
    bit, so an unsure bit costs about the same either way."""
    signed = np.clip(margins, -30, 30)[:, None, :] * model.codewords[None, :, :]
    costs = np.log1p(np.exp(-signed)).sum(axis=2)
    fit = np.exp(costs.min(axis=1, keepdims=True) - costs)
    return costs.argmin(axis=1), 1 / fit.sum(axis=1)


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Language of every document from its whole text.

    Returns ``id_col``, lang_pred, score (0 to 1) and ambiguous.  A null text
    or one without a letter is ``und`` with score 0, as is everything when the
    model has learnt no language.  Rows are judged one by one; other columns
    are ignored."""
    kind = docs.schema[id_col].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in slices(batches, most=1 << 19, rows=SLICE_ROWS):
            texts = batch.column(1)
            counts = ngram_counts(texts)
            sizes = np.maximum(counts.sum(axis=1, keepdims=True), 1) / SHARPNESS
            known = has_letter(texts) & bool(model.languages)
            best, score = np.full(len(texts), -1), np.zeros(len(texts))
            if model.languages:
                found, sure = decode(model, counts @ model.weights.T / sizes)
                best, score = np.where(known, found, -1), np.where(known, sure, 0.0)
            columns = [batch.column(0), pa.array(names[best], pa.string()), pa.array(score, pa.float64()), pa.array(score < AMBIGUOUS)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "lang_pred", "score", "ambiguous"])

    picked = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    schema = f"id {kind}, lang_pred string, score double, ambiguous boolean"
    return picked.mapInArrow(predict, schema).withColumnRenamed("id", id_col)


def in_fold(id_col: str, folds: int = 5) -> Column:
    """Whether a document is held out from training, by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every row of ``documents``, learnt from four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_languages(docs.where(~in_fold("doc_id")))
    found = predict_languages(docs, model)
    return found.select("doc_id", in_fold("doc_id").alias("held_out"), "lang_pred", "score", "ambiguous")

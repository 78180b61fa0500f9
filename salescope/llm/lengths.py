"""Token counts of a corpus for every context limit at once.

Documents are reduced to a histogram of their encoded lengths.  It is exact and
small, and sums over its tail answer for any limit how many tokens remain when
documents are cut there, how many documents are cut, and any quantile.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.encoding import load_word_encoder
from salescope.llm.words import slices


def length_histogram(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Documents by encoded length: n_tokens, n_docs.

    A null text has length 0, repeated rows count each time, and an empty
    table gives an empty histogram.  Other columns are ignored."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_word_encoder(tokenizer_file)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(encoder(batch.column(0))[1], pa.int64())], names=["n_tokens"])

    lengths = docs.select(F.col(text).alias("text")).mapInArrow(measure, "n_tokens long")
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each length in the histogram means as a context limit.

    Adds docs_cut (longer documents), tokens_kept (tokens left when every
    document is cut at this length), tokens_total, and quantile (share of
    documents up to this length).  Between two lengths of the histogram
    tokens_kept grows by docs_cut per token, so the rows answer for every limit."""
    order = Window.orderBy("n_tokens")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    docs = F.sum("n_docs").over(order)
    tokens = F.sum(F.col("n_docs") * F.col("n_tokens"))
    cut = F.sum("n_docs").over(everything) - docs
    return histogram.select(
        "n_tokens",
        "n_docs",
        cut.alias("docs_cut"),
        (tokens.over(order) + cut * F.col("n_tokens")).alias("tokens_kept"),
        tokens.over(everything).alias("tokens_total"),
        (docs / F.sum("n_docs").over(everything)).alias("quantile"),
    )


def length_quantile(limits: DataFrame, share: float) -> DataFrame:
    """The smallest length that covers at least ``share`` of the documents."""
    return limits.where(F.col("quantile") >= share).agg(F.min("n_tokens").alias("n_tokens"))


def tokens_within(limits: DataFrame, limit: int) -> DataFrame:
    """Tokens left of the corpus when every document is cut at ``limit``."""
    below = limits.where(F.col("n_tokens") <= limit).agg(F.max(F.struct("n_tokens", "tokens_kept", "docs_cut")).alias("row"))
    grown = F.col("row.tokens_kept") + F.col("row.docs_cut") * (F.lit(limit) - F.col("row.n_tokens"))
    everyone = limits.agg(F.sum("n_docs").alias("n"))
    return below.crossJoin(everyone).select(F.coalesce(grown, F.col("n") * limit, F.lit(0)).cast("long").alias("tokens_kept"))


def corpus_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Context limits of all ``documents``, one row per encoded length."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return context_limits(length_histogram(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer))

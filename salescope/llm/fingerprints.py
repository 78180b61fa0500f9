"""Document fingerprints from the terms that tell documents apart (I-Match).

Terms that occur in very few or in very many documents say little about what a
text is, so only those within a band of inverse document frequency count.  A
document's distinct terms in the band are sorted and hashed, once for each of
several random subsets of the lexicon.  Small edits change the hashes of some
subsets and leave others alone, so the share of equal hashes tells how alike
two texts are.  Subsets come in several sizes: for a long text the small ones
stay equal, for a short text the large ones are not empty.

Terms are counted in classes by hash, which bounds everything that is kept per
term.  All of it is SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.tables import stored

CLASSES = 1 << 22
"""Classes that terms fall into by hash."""
RAREST, COMMONEST = 0.0005, 0.1
"""Shares of documents between which a term's frequency lies.  As a document
holds each term once, at most (terms per document / RAREST) classes can pass."""
SHARES = (4, 16, 64, 256, 1024)
"""One term in so many is in a random subset; one further subset has them all."""
SUBSETS = 4
"""Random subsets of each size."""
EMPTY = "-"


def term_classes(text: Column) -> Column:
    """The class of every word of a text, A-Z read as a-z."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(CLASSES)).cast("int"))


def lexicon(docs: DataFrame, text: str = "text", rarest: float = RAREST, commonest: float = COMMONEST) -> list[int]:
    """The classes within the band, as a map of bits in 64-bit numbers.

    Every document counts once for each of its terms.  Of the counts only the
    map comes back, whose size is fixed."""
    total = docs.count()
    terms = docs.select(F.explode(F.array_distinct(term_classes(F.col(text)))).alias("term"))
    banded = terms.groupBy("term").count().where(F.col("count").between(max(2, math.ceil(rarest * total)), max(2, commonest * total)))
    bit = F.expr("shiftleft(1L, pmod(term, 64))")
    bits = [0] * (CLASSES // 64)
    for row in banded.groupBy(F.floor(F.col("term") / 64).alias("at")).agg(F.bit_or(bit).alias("bits")).toLocalIterator():
        bits[row["at"]] = row["bits"]
    return bits


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def terms_hash(terms: Column) -> Column:
    return F.when(F.size(terms) == 0, EMPTY).otherwise(F.substring(F.lpad(F.hex(F.xxhash64(terms)), 16, "0"), 1, 8))


def fingerprint(text: Column, bits: list[int]) -> Column:
    """A hash for every subset of the lexicon, as an array; EMPTY where the text
    has no term in it.  A text without any term in the band is judged by all its
    terms.  Null is read as an empty text, which has EMPTY hashes only; equal
    texts always have equal fingerprints."""
    known = F.split(F.lit(" ".join(map(str, bits))), " ").cast("array<bigint>")

    def draw(terms: Column, seed: int) -> Column:
        return F.transform(terms, lambda term: F.xxhash64(term, F.lit(seed)))

    def subset(draws: Column, share: int) -> Column:
        return terms_hash(F.filter(draws, lambda x: F.pmod(x, F.lit(share)) == 0))

    def subsets(terms: Column) -> Column:
        drawn = [bound(draw(terms, seed), lambda draws: F.array(*[subset(draws, share) for share in SHARES])) for seed in range(SUBSETS)]
        return F.concat(F.array(terms_hash(terms)), *drawn)

    def banded(terms: Column) -> Column:
        inside = F.filter(terms, lambda t: F.getbit(F.get(known, F.shiftright(t, 6)), F.pmod(t, F.lit(64))) == 1)
        return F.when(F.size(inside) > 0, inside).otherwise(terms)

    return bound(bound(F.array_sort(F.array_distinct(term_classes(text))), banded), subsets)


def likeness(one: Column, other: Column) -> Column:
    """Share of subsets with equal hashes, among those not empty in both; two
    texts without any term are alike."""
    pairs = F.filter(F.arrays_zip(one.alias("a"), other.alias("b")), lambda p: (p["a"] != EMPTY) | (p["b"] != EMPTY))
    equal = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
    return F.when(F.size(pairs) == 0, 1.0).otherwise(equal / F.size(pairs)).cast("double")


def next_ids(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id_col`` and next_id, the next one in ascending order; the last is
    followed by the first.  Ids are unique and not null.

    Spark deals the ids to ranges.  Each range is ordered by itself, and its
    last id is followed by the first of the next range."""
    ids = docs.select(F.col(id_col).alias("id")).repartitionByRange("id").sortWithinPartitions("id")
    ids = stored(ids.withColumn("range", F.shiftright(F.monotonically_increasing_id(), 33)), "ordered-ids")
    # One row per range.
    ranges = ids.groupBy("range").agg(F.min("id").alias("first"))
    follower = F.coalesce(F.lead("first").over(Window.orderBy("range")), F.min("first").over(Window.partitionBy()))
    ranges = ranges.select(F.col("range"), follower.alias("follower"))
    after = F.lead("id").over(Window.partitionBy("range").orderBy("id"))
    return ids.withColumn("after", after).join(ranges, "range").select(F.col("id").alias(id_col), F.coalesce("after", "follower").alias("next_id"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every row of ``documents`` and of an edited copy, whose
    second half is replaced by the beginning of the next document, with the
    likeness of the document to the copy and to the next document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bits = lexicon(docs)
    own = docs.select("doc_id", "text", fingerprint(F.col("text"), bits).alias("marks"))
    half = F.floor(F.length("text") / 2).cast("int")
    order = stored(next_ids(docs).join(docs.select("doc_id", half.alias("half")), "doc_id").withColumnRenamed("doc_id", "of"), "next-documents")
    following = own.join(order, F.col("doc_id") == F.col("next_id")).select("of", F.substring(F.col("text"), F.lit(1), F.col("half")).alias("head"), F.col("marks").alias("next_marks"))
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.col("head"))
    found = own.join(following, F.col("doc_id") == F.col("of")).withColumn("edited", edited)
    found = found.withColumn("edited_marks", fingerprint(F.col("edited"), bits))
    return found.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.array_join("marks", " ").alias("fingerprint"),
        F.array_join("edited_marks", " ").alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
    )

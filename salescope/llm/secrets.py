"""Credentials in texts, by pattern and by character statistics.

Patterns find assignments (``password=...``), access keys and long hexadecimal
strings.  For what has no such form, two first-order Markov models of
characters are compared: one of random strings, one of ordinary words and
identifiers.  A long token whose log-likelihood ratio favours the random model
by a margin counts as a secret.  Everything is built from SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEXADECIMAL = r"[0-9a-f]{32,}"
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}={0,2}"
"""Long tokens with a letter: digits alone number things and are no keys."""
KINDS = ("assign", "access", "hex", "random")
SPAN = "array<struct<start:int,rank:int,end:int>>"

TRAINING_DOCUMENTS = 2000
"""Documents, about, whose words train the model of ordinary strings."""
MARGIN = 12.0
"""Natural-log likelihood ratio from which a token counts as random."""
PRIOR = 20.0
"""Pairs' worth of trust in the frequency of single characters."""
CODES = 128
CODE_WORDS = """
account action active add address admin all api app array async auth base block buffer build button cache call check child class clear
client close code color column command config connection content context control count create current data database date debug default
delete device directory domain element enable error event factory field file filter find first format function get group handler hash
header height helper host image index info init input instance integration interface internal item job json key label last layout length
level library link list load local log main manager map max menu message method min mode model module name network next node number object
option order output package page parameter parent parse path payment plugin point policy pool position prefix process product profile
project property provider query queue read record remove render request reset resource response result role root run schedule schema
search section select send server service session set settings size sort source start state static status storage stream string style
system table target task template test text thread time token total tree type update upload url user util valid value version view width
window write
"""
"""Words that names in programs are made of; prose alone does not teach them."""


def joined_names(text: Column) -> Column:
    """The words of a text, three at a time, joined the ways that names in
    programs and paths are: ``OneTwoThree``, ``one_two_three``,
    ``ONE_TWO_THREE``, ``one-two-three`` and ``one/two/three``."""

    def joined(text: Column, mark: str) -> Column:
        word = "[A-Za-z]{2,}"
        merged = F.regexp_replace(text, f"({word}) ({word}) ({word})", f"$1{mark}$2{mark}$3")
        return F.regexp_extract_all(merged, F.lit(f"[A-Za-z{mark}]{{2,}}"), F.lit(0))

    low = F.lower(text)
    return F.concat(joined(F.initcap(low), ""), joined(low, "_"), joined(F.upper(text), "_"), joined(low, "-"), joined(low, "/"))


def labelled_strings(docs: DataFrame, sample_rows: int = TRAINING_DOCUMENTS, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Training strings (value, is_random) from about ``sample_rows`` documents.

    Ordinary ones are the documents' words of letters, as they are, in capitals
    and joined to names, and names made of CODE_WORDS; random ones are digests
    of the documents' ids written in the alphabets that keys use."""
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text).alias("text")).sample(fraction=share, seed=11)
    digest = F.sha2(F.coalesce("id", F.lit("")), 256)
    random = F.array(F.base64(F.unhex(digest)), F.substring(digest, 1, 40), F.upper(F.substring(F.base64(F.unhex(digest)), 1, 20)))
    # In another order for every document, so that each brings other names.
    code = F.sort_array(F.transform(F.array(*map(F.lit, CODE_WORDS.split())), lambda w: F.struct(F.xxhash64(w, "id"), w.alias("word"))))["word"]
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"[A-Za-z_-]{2,}"), F.lit(0))
    names = joined_names(F.concat_ws(" ", "text", F.array_join(code, " ")))
    ordinary = F.concat(words, F.transform(words, F.upper), names)
    return sample.select(F.explode(random).alias("value"), F.lit(True).alias("is_random")).unionAll(
        sample.select(F.explode(ordinary).alias("value"), F.lit(False).alias("is_random"))
    )


def train_markov(strings: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of ASCII characters, random over
    ordinary, at place ``128 * first + second``.  Pairs are counted in Spark;
    at most 2 * 128 * 128 counts come back.  Pairs whose first character is
    rare lean on how frequent the second one is by itself."""
    value = F.col("value")
    pairs = F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda i: value.substr(i, F.lit(2)))
    counts = (
        strings.where(F.length("value").between(2, 200))
        .select("is_random", F.explode(pairs).alias("pair"))
        .groupBy("is_random", F.ascii("pair").alias("first"), F.ascii(F.substring("pair", 2, 1)).alias("second"))
        .count()
        .where(f"first < {CODES} and second < {CODES}")
        .collect()
    )
    alphabet = [c for c in range(CODES) if chr(c).isalnum() or chr(c) in "+/_-="]
    seen = {(r["is_random"], r["first"], r["second"]): r["count"] for r in counts}
    models = []
    for kind in (True, False):
        single = {b: 0.5 + sum(seen.get((kind, a, b), 0) for a in alphabet) for b in alphabet}
        total = sum(single.values())
        after = {a: sum(seen.get((kind, a, b), 0) for b in alphabet) for a in alphabet}
        models.append({(a, b): (seen.get((kind, a, b), 0) + PRIOR * single[b] / total) / (after[a] + PRIOR) for a in alphabet for b in alphabet})
    table = [0.0] * (CODES * CODES)
    for a, b in models[0]:
        table[CODES * a + b] = math.log(models[0][a, b] / models[1][a, b])
    return table


def random_score(value: Column, table: list[float]) -> Column:
    """Log-likelihood ratio of a string of ASCII characters, in one pass."""
    ratios = F.split(F.lit(" ".join(f"{x:.5f}" for x in table)), " ").cast("array<double>")
    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum"))

    def step(state: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.struct(code.alias("last"), (state["sum"] + F.get(ratios, state["last"] * CODES + code)).alias("sum"))

    return F.aggregate(F.split(value, ""), start, step, lambda state: state["sum"])


def match_spans(text: Column, pattern: str, kind: str, keep=None, group: int = 0) -> Column:
    """Spans of the leftmost non-overlapping matches of ``pattern``, in code
    points with the end exclusive; ``keep`` filters by the match's ``group``.

    Splitting at the pattern gives the stretches between matches, and the
    running length of both gives the places."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    tested = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    wanted = F.transform(tested, keep) if keep else F.transform(tested, lambda _: F.lit(True))
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"), F.transform(whole, F.length).alias("size"), wanted.alias("wanted")
    )
    none = F.array().cast(SPAN)
    rank = F.lit(KINDS.index(kind))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(part["size"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), rank.alias("rank"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(part["wanted"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def secret_spans(text: Column, table: list[float], margin: float = MARGIN) -> tuple[Column, Column]:
    """Spans by pattern, and further ones by character statistics that touch none of them."""
    by_pattern = F.array_sort(
        F.concat(
            match_spans(text, ASSIGNED, "assign", lambda value: F.length(value) >= 8, group=2),
            match_spans(text, ACCESS_KEY, "access"),
            match_spans(text, HEXADECIMAL, "hex"),
        )
    )
    return by_pattern, match_spans(text, TOKEN, "random", lambda value: random_score(value, table) > margin)


def find_secrets(docs: DataFrame, table: list[float], margin: float = MARGIN, text: str = "text") -> DataFrame:
    """Add ``pattern_spans`` and ``spans`` (all of them) to every document,
    as arrays of (start, rank, end) in order; ``rank`` counts in KINDS.

    A null text is read as empty.  Spans of different kinds may overlap each
    other, except that a random token never overlaps a span found by pattern.
    Columns of these two names are replaced; all others stay."""
    by_pattern, random = secret_spans(F.coalesce(F.col(text), F.lit("")), table, margin)
    free = F.filter("random", lambda r: ~F.exists("pattern_spans", lambda p: (p["start"] < r["end"]) & (r["start"] < p["end"])))
    spans = F.when(F.size("random") == 0, F.col("pattern_spans")).otherwise(F.array_sort(F.concat("pattern_spans", free)))
    # All other columns travel in one, so that none can clash with a helper's name.
    document = F.struct(*[c for c in docs.columns if c not in ("pattern_spans", "spans")]).alias("document")
    found = docs.select(document, by_pattern.alias("pattern_spans"), random.alias("random"))
    return found.select("document", "pattern_spans", spans.alias("spans")).select("document.*", "pattern_spans", "spans")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans give one."""

    def step(state: Column, span: Column) -> Column:
        between = text.substr(state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        new = F.concat(state["out"], F.when(span["start"] >= state["at"], F.concat(between, F.lit(mark))).otherwise(""))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), new.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cut = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], text.substr(s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every row of ``documents``: counts by kind, all spans, and a
    SHA-256 digest of the spans found by pattern."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_secrets(docs.select("doc_id", "text"), train_markov(labelled_strings(docs)))

    def count(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda s: s["rank"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS[:3]],
        F.sha2(span_text(F.col("pattern_spans")), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )

"""Quality rules as a short-circuit cascade.

Each rule says which documents it rejects.  Rules differ in what they cost and
in how much they reject, so both are estimated on a sample first; the rules
then run in order of rejections per second, and a rule sees only documents
that every earlier rule let pass.  The order changes the work, never the
verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.words import slices, text_bytes, window_hashes, word_bounds, word_hashes

WINDOW = 8
SAMPLE_ROWS = 2000
"""Documents, about, on which cost and selectivity of the rules are estimated."""

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[ord("A") : ord("Z") + 1] = True
_LOWER = np.zeros(256, bool)
_LOWER[ord("a") : ord("z") + 1] = True

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Texts:
    """A slice of documents with the measures that rules share."""

    def __init__(self, texts: pa.StringArray):
        self.texts = texts
        self.data, self.offsets = text_bytes(texts)
        self.starts, self.ends, self.first_word = word_bounds(self.data, self.offsets)
        self.hashes = word_hashes(self.data, self.starts, self.ends)
        self.n_words = np.diff(self.first_word)
        self.n_symbols = self.count(_SYMBOL[self.data])
        self.word_chars = self._word_chars()
        self.n_lines, self.n_dup_lines = self._lines()
        self.n_repeat_words = np.array([repeated_words(h) for h in self.words()], np.int64)

    def count(self, marks: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        total = np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))
        return np.diff(total[self.offsets])

    def words(self, chosen: np.ndarray | None = None) -> Iterator[np.ndarray]:
        """The word hashes of each (chosen) text."""
        for i in range(len(self.texts)) if chosen is None else chosen:
            yield self.hashes[self.first_word[i] : self.first_word[i + 1]]

    def _word_chars(self) -> np.ndarray:
        begins = np.concatenate(([0], np.cumsum((self.data & 0xC0) != 0x80, dtype=np.int64)))
        lengths = np.concatenate(([0], np.cumsum(begins[self.ends] - begins[self.starts])))
        return np.diff(lengths[self.first_word])

    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        lines, repeats = [], []
        for text in self.texts.to_pylist():
            filled = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
            lines.append(len(filled))
            repeats.append(len(filled) - len(set(filled)))
        return np.array(lines, np.int64), np.array(repeats, np.int64)


def repeated_words(hashes: np.ndarray, window: int = WINDOW) -> int:
    """Words of one text that lie in a run of ``window`` words which the text
    holds more than once, the first occurrence included."""
    runs = window_hashes(hashes, window)
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(runs, twice))
    covered = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + window, -1)
    return int((np.cumsum(covered)[:-1] > 0).sum())


def rejects_symbols(texts: Texts, rows: np.ndarray) -> np.ndarray:
    """More than one mark of markup or menus for every ten words."""
    return 10 * texts.n_symbols[rows] > texts.n_words[rows]


def rejects_word_length(texts: Texts, rows: np.ndarray) -> np.ndarray:
    """Words shorter than 2 or longer than 20 characters on average."""
    chars, words = texts.word_chars[rows], texts.n_words[rows]
    return (chars < 2 * words) | (chars > 20 * words)


def rejects_repeated_lines(texts: Texts, rows: np.ndarray) -> np.ndarray:
    """Three or more lines, and over three in ten, repeat an earlier one."""
    repeats = texts.n_dup_lines[rows]
    return (repeats >= 3) & (10 * repeats > 3 * texts.n_lines[rows])


def rejects_capitals(texts: Texts, rows: np.ndarray) -> np.ndarray:
    """More capital than small letters."""
    out = np.zeros(len(rows), bool)
    for i, row in enumerate(rows):
        data = texts.data[texts.offsets[row] : texts.offsets[row + 1]]
        out[i] = np.count_nonzero(_UPPER[data]) > np.count_nonzero(_LOWER[data])
    return out


def rejects_few_distinct_words(texts: Texts, rows: np.ndarray) -> np.ndarray:
    """Over 50 words, of which fewer than one in twenty is new.  Very long
    texts are held to 500 distinct words, as vocabulary grows slower than text."""
    out = np.zeros(len(rows), bool)
    for i, hashes in enumerate(texts.words(rows)):
        out[i] = len(hashes) > 50 and len(np.unique(hashes)) < min(500, len(hashes) / 20)
    return out


def rejects_stutter(texts: Texts, rows: np.ndarray) -> np.ndarray:
    """Over three in ten words equal the word before."""
    out = np.zeros(len(rows), bool)
    for i, hashes in enumerate(texts.words(rows)):
        out[i] = 10 * np.count_nonzero(hashes[1:] == hashes[:-1]) > 3 * len(hashes)
    return out


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Texts, np.ndarray], np.ndarray]


RULES = (
    Rule("symbols", rejects_symbols),
    Rule("word_length", rejects_word_length),
    Rule("repeated_lines", rejects_repeated_lines),
    Rule("capitals", rejects_capitals),
    Rule("few_distinct_words", rejects_few_distinct_words),
    Rule("stutter", rejects_stutter),
)


def estimate_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS, text: str = "text") -> DataFrame:
    """Per rule, over a sample of about ``sample_rows`` documents: documents
    seen, documents rejected and seconds taken, every rule seeing every
    document."""
    total = docs.count()
    sample = docs.select(F.col(text).alias("text")).sample(fraction=min(1.0, sample_rows / max(total, 1)), seed=7)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch.column(0))
            rows = np.arange(batch.num_rows)
            for rule in rules:
                start = time.thread_time()
                rejected = int(rule.rejects(texts, rows).sum())
                spent = time.thread_time() - start
                yield pa.RecordBatch.from_pydict(
                    {"rule": [rule.name], "seen": [len(rows)], "rejected": [rejected], "seconds": [spent]}
                )

    found = sample.mapInArrow(measure, "rule string, seen long, rejected long, seconds double")
    return found.groupBy("rule").agg(*[F.sum(c).alias(c) for c in ("seen", "rejected", "seconds")])


def order_rules(estimates: DataFrame, rules: Sequence[Rule] = RULES) -> list[Rule]:
    """Rules by rejections per second, highest first; unmeasured ones keep their place at the end."""
    rate = {r["rule"]: r["rejected"] / max(r["seconds"], 1e-9) for r in estimates.collect()}
    return sorted(rules, key=lambda rule: -rate.get(rule.name, -1.0))


def run_cascade(texts: Texts, passed: np.ndarray, rules: Sequence[Rule]) -> np.ndarray:
    """Which texts every rule lets pass, of those that ``passed`` so far."""
    rows = np.flatnonzero(passed)
    for rule in rules:
        if not len(rows):
            break
        rows = rows[~rule.rejects(texts, rows)]
    kept = np.zeros(len(passed), bool)
    kept[rows] = True
    return kept


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures and verdict of every document.

    Returns ``id_col``, the measures n_words, word_chars (code points in
    words), n_symbols, n_dup_lines (lines with a word, equal to an earlier
    line) and n_repeat_words (words in 8-word runs that the text repeats),
    ``base_failed`` (fewer than 20 words, or over 30% of them in repeated runs)
    and ``kept``: not failed so and passed by every rule.  A null text counts
    as empty and fails.  Rows are judged one by one, so repeated rows each get
    the same verdict; other columns are ignored."""
    ordered = order_rules(estimate_rules(docs, rules, text=text), rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch.column(1))
            failed = (texts.n_words < 20) | (100 * texts.n_repeat_words > 30 * texts.n_words)
            kept = run_cascade(texts, ~failed, ordered)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(getattr(texts, m), pa.int64()) for m in MEASURES], pa.array(failed), pa.array(kept)],
                names=[id_col, *MEASURES, "base_failed", "kept"],
            )

    picked = docs.select(F.col(id_col), F.col(text).alias("text"))
    measures = ", ".join(f"{m} long" for m in MEASURES)
    kind = docs.schema[id_col].dataType.simpleString()
    return picked.mapInArrow(judge, f"`{id_col}` {kind}, {measures}, base_failed boolean, kept boolean")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every row of ``documents``."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))

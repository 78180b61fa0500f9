"""Token alignment and fingerprints against plain versions; all content is made up."""

import os
import tracemalloc
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salescope.llm import fingerprints, token_links

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
BYTE_FILE, PIECE_FILE = (os.path.join(TOKENIZERS, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD = ["a  b \n c\n  d\t e ", "▁ held", "<|endoftext|> is text, <s> too", "naïve 日本語のテキスト 😀😀 𝄞 x", "a\x00 b c", " lead", "don't  stop…  now 　 wide   x", "\r\n\r\n", "tab\tthen space", "é combining ​ zero"]


@pytest.fixture(scope="module")
def texts(rows):
    return [r[1] for r in rows] + ODD


def plain_alignment(texts):
    """Tokens of whole texts, cut where both end, without any parts."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(BYTE_FILE), SentencePieceProcessor(model_file=PIECE_FILE)
    a.encode_special_tokens = True
    letters = token_links.byte_letters()
    out = []
    for text in texts:
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            out.append((0, 0, [], []))
            continue
        ends_a, ends_b = (list(accumulate(map(len, written))) for written in (bytes_a, bytes_b))
        groups, links, i, j = [], [], 0, 0
        at_b = {end: k for k, end in enumerate(ends_b)}
        for k, end in enumerate(ends_a):
            if end in at_b:
                groups.append(",".join(map(str, ids_a[i : k + 1])) + "|" + ",".join(map(str, ids_b[j : at_b[end] + 1])))
                links.append((ids_a[k], ids_b[at_b[end]]))
                i, j = k + 1, at_b[end] + 1
        out.append((len(ids_a), len(ids_b), groups, links))
    return out


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")
def test_alignment_matches_whole_texts(spark, texts, tmp_path):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in token_links.document_token_links(spark, str(tmp_path)).collect()}
    plain = plain_alignment(texts)
    counts = Counter(link for *_, links in plain for link in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    for i, (n_a, n_b, groups, links) in enumerate(plain):
        best = sum(counts[link] == highest[link[1]] for link in links)
        digest = sha256(";".join(groups).encode()).hexdigest() if n_a else ""
        assert tuple(found[i]) == (i, n_a, n_b, len(groups), len(links), best, sum(counts[link] for link in links), digest), texts[i] and texts[i][:50]


def test_fingerprints_follow_the_text(spark, texts, tmp_path):
    spark.createDataFrame([(3 * i, text) for i, text in enumerate(texts)][::-1], "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"] // 3: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    marks = {}
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        half, row = len(text) // 2, found[i]
        edited = text[: len(text) - half] + following[:half]
        assert row["n_chars"] == len(text) and row["edited_sha256"] == sha256(edited.encode()).hexdigest()
        assert marks.setdefault(text, row["fingerprint"]) == row["fingerprint"]
        pairs = [(a, b) for a, b in zip(row["fingerprint"].split(" "), found[(i + 1) % len(texts)]["fingerprint"].split(" ")) if (a, b) != ("-", "-")]
        assert row["near_next"] == pytest.approx(sum(a == b for a, b in pairs) / len(pairs) if pairs else 1.0)
    assert sum(r["near_edited"] for r in found.values()) > sum(r["near_next"] for r in found.values())


def test_terms_outside_the_band_do_not_count(spark):
    # "the" is in all texts and the numbers are in one each.
    texts = [f"the {'apple pear' if i % 10 == 0 else 'brick stone'} {i}" for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bits = fingerprints.lexicon(docs, commonest=0.2)
    rows = docs.select("doc_id", fingerprints.fingerprint(F.col("text"), bits).alias("marks")).collect()
    marks = {r["doc_id"]: tuple(r["marks"]) for r in rows}
    assert len({marks[i] for i in range(0, 100, 10)}) == 1 and len({marks[i] for i in range(100) if i % 10}) == 90
    none = spark.createDataFrame([], "doc_id long, text string")
    assert none.select(fingerprints.fingerprint(F.col("text"), fingerprints.lexicon(none))).isEmpty()


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")
def test_aligning_many_distinct_words_takes_little_memory():
    aligner = token_links.Aligner(BYTE_FILE, PIECE_FILE)
    words = pa.array([" ".join(f"w{i * 7919:x}" for i in range(start, start + 1000)) for start in range(0, 100_000, 1000)])
    tracemalloc.start()
    try:
        aligner(words)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 50 * words.nbytes

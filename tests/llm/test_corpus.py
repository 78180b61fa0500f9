"""Corpus operations against plain versions, round trips and held-out rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salescope.llm import (
    encoding,
    languages,
    lengths,
    mixing,
    near_copies,
    pseudonyms,
    quality,
    secrets,
    token_files,
    top_vectors,
)
from salescope.llm.graphs import components

WORD = re.compile("[^\x20\x09-\x0D]+")
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
WORD_FILE, PIECE_FILE = (os.path.join(TOKENIZERS, name) for name in ("word_bpe_49k.json", "piece_bpe_32k.model"))


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_measures_match_a_plain_version(docs, rows):
    found = by_id(quality.judge_quality(docs))
    for doc_id, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        runs = defaultdict(list)
        for i in range(len(words) - 7):
            runs[tuple(words[i : i + 8])].append(i)
        repeated = {j for places in runs.values() if len(places) > 1 for i in places for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        row = found[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row["kept"] and row["base_failed"])


def test_rule_order_follows_rejections_per_second_and_keeps_the_verdict(spark, docs):
    estimates = spark.createDataFrame([("capitals", 10, 1, 1.0), ("symbols", 10, 5, 1.0)], "rule string, seen long, rejected long, seconds double")
    assert [r.name for r in quality.order_rules(estimates)][:2] == ["symbols", "capitals"]
    forward, backward = (by_id(quality.judge_quality(docs, rules)) for rules in (quality.RULES, quality.RULES[::-1]))
    assert {i: r["kept"] for i, r in forward.items()} == {i: r["kept"] for i, r in backward.items()}


def test_secrets_match_a_plain_version(spark):
    # All credentials below are made up for the test.
    hexes = "0123456789abcdef" * 2
    texts = [None, "", "é password = 'hunter2-hunter2' x", "token: short", f"API_KEY={hexes} {hexes}", "AKIA" + "Z9" * 8, "AKIASHORT", "secret: secret: abcdefghij"]
    texts += ["plain words only and thenonlyverylongordinarywords", "key Zq8vK2xTf9LmW4pRb7NcY1dHs6Gj"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    trained = secrets.train_markov(secrets.labelled_strings(spark.createDataFrame([(i, "many ordinary words stand in this text") for i in range(200)], "doc_id long, text string")))
    found = by_id(secrets.find_secrets(docs, trained).withColumn("hidden", secrets.redact(F.coalesce("text", F.lit("")), F.col("spans"))))
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for doc_id, text in enumerate(texts):
        text = text or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert [tuple(s) for s in found[doc_id]["pattern_spans"]] == sorted(spans)
    assert [s["rank"] for s in found[9]["spans"]] == [3] and found[9]["hidden"] == "key [secret]"
    assert found[8]["spans"] == [] and found[4]["hidden"] == "[secret] [secret]"


def test_names_in_programs_are_no_secrets(spark):
    # Names and random strings are made up for the test.
    names = ["getUserAccountSettings", "org/apache/spark/sql/catalyst", "AbstractSingletonProxyFactoryBean", "MAX_CONNECTION_TIMEOUT_SECONDS"]
    names += ["test_pieces_round_trip_and_score_best", "/usr/share/python3/dist-packages", "XMLHttpRequestEventTarget", "node-exporter-full-dashboard"]
    rng = random.Random(6)
    strings = ["".join(rng.choices("ABCDEFGHKMNPQRSTabcdefghkmnpqrst23456789", k=n)) for n in (20, 24, 32, 40) * 5]
    training = spark.createDataFrame([(i, "some plain words of prose stand in here") for i in range(100)], "doc_id long, text string")
    found = by_id(secrets.find_secrets(spark.createDataFrame(list(enumerate(names + strings)), "doc_id long, text string"), secrets.train_markov(secrets.labelled_strings(training))))
    assert [len(found[i]["spans"]) for i in range(len(found))] == [0] * len(names) + [1] * len(strings)


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    # All personal data below is made up for the test.
    texts = ["to ann.7@mail.example.com, +1 (988) 555-2485", "ann.7@mail.example.com", "4041894974608795 4041894974608796", "2024-02-29 2023-02-30 10.0.0.255 10.0.0.256", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(pseudonyms.replace_personal_data(docs, "key"))
    assert found[1]["text"] in found[0]["text"] and "ann.7" not in found[0]["text"]
    assert re.fullmatch(r"to [a-z]{3}\.\d@[a-z]{4}\.[a-z]{7}\.com, \+1 \(\d{3}\) \d{3}-\d{4}", found[0]["text"])
    card, wrong = found[2]["text"].split()
    digits = [int(d) for d in card[::-1]]
    assert sum(digits[::2]) % 10 == (-sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 and wrong == "4041894974608796"
    assert found[3]["text"].split()[1::2] == ["2023-02-30", "10.0.0.256"] and found[3]["n_replaced"] == 2
    assert (found[4]["text"], found[4]["n_replaced"], found[5]["text"]) == (None, 0, "")
    same = ["4041894974608795", "4041 8949 7460 8795", "4041-8949-7460-8795", "988 555-2485", "988-555-2485", "(988) 555-2485"]
    spelt = by_id(pseudonyms.replace_personal_data(spark.createDataFrame(list(enumerate(same)), "doc_id long, text string"), "key"))
    digits = [re.sub("[^0-9]", "", spelt[i]["text"]) for i in range(6)]
    assert len(set(digits[:3])) == len(set(digits[3:])) == 1 and digits[0] != "4041894974608795" and digits[3] != "9885552485"
    assert [re.sub("[0-9]", "0", r) for r in same] == [re.sub("[0-9]", "0", spelt[i]["text"]) for i in range(6)]
    values = spark.range(20_000).select(F.lpad(F.col("id").cast("string"), 5, "0").alias("v"))
    assert values.select(pseudonyms.permute_text(F.col("v"), "key")).distinct().count() == 20_000


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")
def test_token_files_return_what_the_tokenizer_gives(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(WORD_FILE)
    token_files.write_token_files(docs, f"{tmp_path}/ids", WORD_FILE, end_id=2)
    found, start, sizes = by_id(token_files.read_token_files(spark, f"{tmp_path}/ids")), 0, []
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        row = found[doc_id]
        assert row["ids"] == ids and row["start"] == start
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
        sizes.append(len(ids) - 1)
    limits = lengths.context_limits(lengths.length_histogram(docs, WORD_FILE)).cache()
    assert {r["n_tokens"]: r["n_docs"] for r in limits.collect()} == Counter(sizes)
    for limit in (0, 3, 50, 10**6):
        assert lengths.tokens_within(limits, limit).first()[0] == sum(min(size, limit) for size in sizes)
    assert lengths.length_quantile(limits, 0.5).first()[0] == sorted(sizes)[(len(sizes) - 1) // 2]


def test_wavelet_matrix_answers_like_the_sequence():
    values = np.random.default_rng(1).integers(0, 11, 3000)
    matrix = token_files.WaveletMatrix.build(values)
    assert matrix.values().tolist() == values.tolist() == [matrix.token(i) for i in range(3000)]
    for value in (0, 7, 10, 15, 99):
        assert matrix.places(value).tolist() == np.flatnonzero(values == value).tolist()
        assert matrix.count(value, 123) == int((values[:123] == value).sum())


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")
def test_token_files_are_searched_in_place(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 20)
    texts = ["one two one three"] * 12 + ["two", None, "", "one"]
    docs = spark.createDataFrame([(5 if i < 12 else i, text) for i, text in enumerate(texts)], "doc_id long, text string").repartition(3)
    token_files.write_token_files(docs, f"{tmp_path}/ids", WORD_FILE, end_id=2)
    # Equal rows over several shards come back as often as they were written.
    rows = token_files.read_token_files(spark, f"{tmp_path}/ids").collect()
    assert sorted(r["doc_id"] for r in rows) == [5] * 12 + [12, 13, 14, 15]
    ends = sorted((r["start"], r["start"] + r["n_tokens"]) for r in rows)
    assert ends[0][0] == 0 and all(a[1] == b[0] for a, b in zip(ends, ends[1:]))
    one = next(r["ids"][0] for r in rows if r["doc_id"] == 15)
    wanted = Counter((r["doc_id"], i) for r in rows for i, token in enumerate(r["ids"]) if token == one)
    assert Counter(map(tuple, token_files.find_token(spark, f"{tmp_path}/ids", one).collect())) == wanted
    counts = {r["token"]: r["occurrences"] for r in token_files.count_tokens(spark, f"{tmp_path}/ids", [one, 2, 40_000]).collect()}
    assert counts == {one: 25, 2: 16, 40_000: 0}


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")
def test_encoder_forgets_long_words():
    # Words of 10 KB each, made up for the test.
    encoder = encoding.WordEncoder(lambda words: [[len(word)] for word in words])
    for i in range(0, 4000, 100):
        ids, sizes = encoder(pa.array([f"{j:05d}" * 2000 for j in range(i, i + 100)]))
        assert ids.tolist() == [10_000] * 100 and sizes.tolist() == [1] * 100
    assert encoder.known_bytes < encoding.KNOWN_BYTES + 2_000_000 and len(encoder.places) < 2000


def test_parts_are_shuffled_once_to_find_those_of_several_sets(spark):
    made = [(1, 10), (1, 11), (1, 11), (2, 10), (2, 10), (3, 12)]
    shared = near_copies.shared_by_several(spark.createDataFrame(made, "part long, name long"))
    assert {tuple(r) for r in shared.collect()} == {(1, 10), (1, 11)} and shared.count() == 2
    assert shared._jdf.queryExecution().executedPlan().initialPlan().toString().count("Exchange") == 1


def test_a_rare_language_is_learnt(spark):
    made = [(i, "abcde abc " * 5, "aa") for i in range(3000)] + [(i, "xyzw zyx " * 5, "zz") for i in range(3000, 3010)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    found = languages.predict_languages(docs, languages.train_languages(docs, rows=40))
    assert {(r["lang_pred"], r["count"]) for r in found.groupBy("lang_pred").count().collect()} == {("aa", 3000), ("zz", 10)}


def test_languages_are_told_apart_on_held_out_rows(spark):
    rng = np.random.default_rng(2)
    letters = {"aa": "abcde ", "bb": "defgh ", "cc": "ghijk "}
    made = [(i, "".join(rng.choice(list(letters[lang]), 80)), lang) for i in range(300) for lang in [list(letters)[i % 3]]]
    made += [(300, None, "aa"), (301, "123 !", "bb"), (302, "abc", None)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = languages.train_languages(docs.where(~languages.in_fold("doc_id")))
    found = by_id(languages.predict_languages(docs, model))
    held = [r["doc_id"] for r in docs.where(languages.in_fold("doc_id")).collect() if r["doc_id"] < 300]
    assert held and all(zlib.crc32(str(i).encode()) % 5 == 0 for i in held)
    assert np.mean([found[i]["lang_pred"] == made[i][2] for i in held]) > 0.95
    assert found[300]["lang_pred"] == found[301]["lang_pred"] == "und"
    assert languages.predict_languages(docs, languages.train_languages(docs.limit(0))).where("lang_pred != 'und'").isEmpty()


def test_mix_meets_its_targets(docs, rows):
    mixed = mixing.mix_sources(docs, weights=[3, 1, 2]).cache()
    found = by_id(mixed)
    sizes = {doc_id: len(WORD.findall(text or "")) for doc_id, text, *_ in rows}
    assert {i: r["size"] for i, r in found.items()} == sizes
    totals, taken = Counter(), Counter()
    for r in found.values():
        assert 0 <= r["copies"] <= 2
        totals[r["source"]] += r["size"]
        taken[r["source"]] += r["copies"] * r["size"]
    weights = dict(zip(["s1", "s10", "s2", None], [3, 1, 2, 3]))
    wanted, open_ = {}, set(weights)
    while True:
        left = 1.5 * sum(totals.values()) - sum(wanted.values())
        level = left / sum(weights[s] for s in open_) if open_ else 0
        full = {s for s in open_ if level * weights[s] > 2 * totals[s]}
        if not full:
            break
        wanted |= {s: 2 * totals[s] for s in full}
        open_ -= full
    wanted |= {s: level * weights[s] for s in open_}
    for r in found.values():
        assert r["target"] == pytest.approx(wanted[r["source"]])
    for source in weights:
        largest = max(r["size"] for r in found.values() if r["source"] == source)
        assert abs(taken[source] - wanted[source]) <= largest / 2 + 1
    assert {i: r["copies"] for i, r in by_id(mixing.mix_sources(docs.repartition(5), weights=[3, 1, 2])).items()} == {i: r["copies"] for i, r in found.items()}


def test_top_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [[float(x) for x in rng.normal(size=8)] for _ in range(60)] + [[0.5] * 8] * 30
    rows = list(enumerate(vectors)) + [(90, None), (91, [1.0, None] * 4), (92, [float("nan")] * 8), (100, [1.0] * 3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = defaultdict(list)
    for r in top_vectors.top_vectors(table, F.col("vec_id") % 20 == 0, k=20).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    whole = np.floor(64 * np.array(vectors)).astype(int)
    assert set(found) == {0, 20, 40, 60, 80}
    for query, got in found.items():
        scores = sorted((-int(whole[query] @ whole[i]), i) for i in range(90) if i != query)[:20]
        assert got == [(i, -s) for s, i in scores]


def test_vector_blocks_below_the_cutoff_are_skipped(monkeypatch):
    rng = np.random.default_rng(5)
    near, far = (rng.integers(50, 64, (40, 8)) * sign for sign in (1, -1))
    multiplied = []

    class Counted(top_vectors.BlockPair):
        def __init__(self, queries, candidates, lists):
            multiplied.append(candidates is near)
            super().__init__(queries, candidates, lists)

    monkeypatch.setattr(top_vectors, "BlockPair", Counted)
    query_ids, lowest = np.arange(100, 103), np.full(3, top_vectors.LOWEST)
    blocks = [(query_ids, lowest, near[:3], np.arange(40), near)] + [(query_ids, lowest, near[:3], np.arange(40, 80), far)] * 3
    ((queries, found, scores),) = top_vectors.best_entries(iter(blocks), 5, 2)
    assert multiplied == [True]
    full = near[:3] @ near.T
    expected = [(100 + q, i, full[q, i]) for q in range(3) for i in sorted(range(40), key=lambda i: (-full[q, i], i))[:5]]
    assert list(zip(queries, found, scores)) == expected


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (1, 50)])
def test_near_copies_match_brute_force(docs, rows, words, percent):
    found = by_id(near_copies.near_copies(docs, words, percent))
    sets = {}
    for doc_id, text, *_ in rows:
        have = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(have[i : i + words]) for i in range(len(have) - words + 1)} or ({tuple(have)} if have else set())
    lowest = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(lowest)
        for i in sets:
            for j in range(i):
                both = len(sets[i] & sets[j])
                if both and 100 * both >= percent * len(sets[i] | sets[j]):
                    lowest[i] = lowest[j] = min(lowest[i], lowest[j])
        if before == lowest:
            break
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), lowest[i]) for i in sets}


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (51, 50), (60, 60)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(edges).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {50: 50, 51: 50, 60: 60}


def test_empty_tables_give_empty_results(no_docs):
    assert quality.judge_quality(no_docs).isEmpty()
    assert mixing.mix_sources(no_docs, weights=[1]).isEmpty()
    assert near_copies.near_copies(no_docs).isEmpty()
    assert secrets.find_secrets(no_docs, secrets.train_markov(secrets.labelled_strings(no_docs))).isEmpty()
    assert top_vectors.top_vectors(no_docs.selectExpr("doc_id vec_id", "array(1D) embedding"), F.lit(True)).isEmpty()
    assert hashlib.sha256(b"").hexdigest() == no_docs.sparkSession.range(1).select(F.sha2(secrets.span_text(F.array().cast(secrets.SPAN)), 256)).first()[0]

"""The manifest against a plain version; all content is made up."""

import zlib
from hashlib import sha256

import pytest

from salescope.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def grow(nodes):
    """Root of a list of digests, and per place the digests beside its way."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 16 * 16 :][:16]
            beside[i].append((run[: place % 16], run[place % 16 + 1 :]))
            at[i] = place // 16
        nodes = [h(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], beside


@pytest.mark.parametrize("sizes", [{None: 5, "a": 1, "b": 300, "é": 16, "z": 17}, {f"s{i}": 1 + i % 3 for i in range(40)}, {"only": 1}, {"only": 40}])
def test_manifest_matches_a_plain_version(spark, tmp_path, sizes):
    rows, doc_id = [], 0
    for source, count in sizes.items():
        for i in range(count):
            doc_id += 7
            rows.append((doc_id, [None, "", "Some Ünicode Text", "low"][i % 4], "aa" if i % 2 else None, source, None if i % 5 == 0 else i))
    spark.createDataFrame(rows[::-1], "doc_id long, text string, lang string, source string, n_chars long").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in manifest.document_manifest(spark, str(tmp_path)).collect()}
    leaves, subroots, ways = {}, {}, {}
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = [r for r in rows if r[3] == source]
        digests = [h(*map(field, (r[0], r[3], r[2], r[4], r[1]))) for r in own]
        subroots[source], beside = grow(digests)
        leaves |= {r[0]: d for r, d in zip(own, digests)}
        ways |= {r[0]: w for r, w in zip(own, beside)}
    root, tops = grow(list(subroots.values()))
    tops = dict(zip(subroots, tops))
    assert len(found) == len(rows)
    for doc_id, text, lang, source, n_chars in rows:
        way = ways[doc_id] + tops[source]
        shown = text and text.lower().replace("ü", "Ü") if zlib.crc32(str(doc_id).encode()) % 5 == 0 else text
        folded = h(*map(field, (doc_id, source, lang, n_chars, shown)))
        for left, right in way:
            folded = h(*left, folded, *right)
        wanted = (leaves[doc_id], subroots[source], root, h(*[d for left, right in way for d in left + right]), folded, folded == root)
        assert tuple(found[doc_id])[1:] == wanted


def test_repeated_rows_and_empty_tables(spark, no_docs):
    docs = spark.createDataFrame([(None, "a")] * 3 + [(1, "b")], "doc_id long, source string")
    proved = manifest.prove_documents(docs, manifest.leaf_digest(docs["doc_id"]))
    rows = proved.withColumn("reached", manifest.fold(proved["leaf"], proved["proof"])).collect()
    assert len(rows) == 4 and all(r["reached"] == r["root"] for r in rows)
    assert manifest.prove_documents(no_docs, manifest.leaf_digest(no_docs["doc_id"])).isEmpty()

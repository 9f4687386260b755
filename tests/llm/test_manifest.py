"""The document manifest against a plain Merkle tree. All texts are made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from chainring.llm.manifest import document_manifest, manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, hash string, rows int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def grown(level: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over `level` and each node's siblings on the way there."""
    ways: list[list[tuple[str, str]]] = [[] for _ in level]
    at = list(range(len(level)))
    while len(level) > 1:
        for i, a in enumerate(at):
            run = level[a // 8 * 8:a // 8 * 8 + 8]
            ways[i].append(("".join(run[:a % 8]), "".join(run[a % 8 + 1:])))
            at[i] = a // 8
        level = [sha(*level[i:i + 8]) for i in range(0, len(level), 8)]
    return level[0], ways


def expected(rows: list[tuple]) -> list[tuple]:
    trees: dict[str | None, list[tuple]] = {}
    for row in rows:
        text = row[4].replace("Secret", "secret") if row[4] else row[4]
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(row, row[4]), leaf(row, text)))
    langs = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    lower = [grown([leaf for *_, leaf, _ in sorted(trees[x])]) for x in langs]
    root, upper = grown([subroot for subroot, _ in lower])
    out = []
    for lang, (subroot, ways), above in zip(langs, lower, upper):
        for (named, doc_id, first, now), way in zip(sorted(trees[lang]), ways):
            for left, right in way + above:
                now = sha(left, now, right)
            out.append((doc_id if named else None, first, subroot, root, way + above, now))
    return out


def in_order(rows) -> list[tuple]:
    return sorted(((r[0] is not None, r[0] or 0), r[1], r[2], r[3], [tuple(s) for s in r[4]], r[5]) for r in rows)


def test_proofs_equal_a_plain_tree(spark):
    rows = [(i * i * 37 - 50_000, "s", "en", i, f"Secret {i}", "x", "x", 1) for i in range(600)]  # far-apart ids
    rows += [(i, None, "de", None, f"Text {i}", "x", "x", 1) for i in range(9)]
    rows += [(7, "s", "fi", 1, "alone", "x", "x", 1), (2**63 - 1, "s", None, 1, "é\U0001f642" * 5000, "x", "x", 1),
             (-2**63, "s", None, 1, "", "x", "x", 1), (63, "", "", 1, None, "x", "x", 1), (64, "", "", 1, None, "x", "x", 1)]
    # Equal ids, equal rows and rows without an id.
    rows += [(5, "s", "de", i % 3, "Same", "x", "x", 1) for i in range(40)]
    rows += [(None, "s", "de", i % 30, "Secret", "x", "x", 1) for i in range(60)] + [(None, None, None, None, None, "x", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = manifest(docs, F.replace("text", F.lit("Secret"), F.lit("secret"))).collect()
    assert in_order(found) == in_order(expected(rows))
    untouched = manifest(docs.repartition(3)).select("leaf", "root", "folded_root").collect()
    assert {r.folded_root for r in untouched} == {r.root for r in found}


def test_one_document_and_none(spark):
    one = spark.createDataFrame([(1, "s", "en", 1, "a", "x", "x", 1)], SCHEMA)
    row, = manifest(one).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.siblings == []
    assert manifest(one.where("false")).count() == 0


def test_changed_documents_fail_their_proofs(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    changed = docs.where("crc32(cast(doc_id as string)) % 3 = 0 and text rlike '[A-Z]'").select("doc_id")
    proofs = document_manifest(spark, sf0001)
    assert proofs.count() == docs.count()
    assert {r.doc_id for r in proofs.where("not verified").collect()} == {r.doc_id for r in changed.collect()}

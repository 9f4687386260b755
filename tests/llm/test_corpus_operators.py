"""The corpus operators against brute force, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chainring.llm import similar_vectors as vectors
from chainring.llm import shards, top_products
from chainring.llm.language import document_languages, identify_languages, learn_filters
from chainring.llm.near_duplicates import near_duplicates, shingle_sets
from chainring.llm.packing import pack_documents
from chainring.llm.personal_data import all_spans, find_personal_data, redacted
from chainring.llm.quoted_chats import chats
from chainring.llm.repeated_passages import WINDOW, without_repeated_passages
from chainring.llm.subwords import decode_texts, encode_texts
from chainring.llm.toxicity import document_toxicity, learn_toxicity, score_toxicity

TOKENIZERS = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id long, text string, lang string, score string, spans string, n_words string, ids string, node string"


def words(text: str | None) -> list[str]:
    return [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]


def odd_texts() -> list[tuple[int, str | None]]:
    """Copies, near copies, shared passages, repeated words, null, empty, very long and single-word texts."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(1, 7))) for _ in range(900)]
    texts: list[str | None] = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 160))) for _ in range(60)]
    for text in texts[:25]:
        for edits in (0, 1, 3, 6):
            copy = text.split(" ")
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy).replace("a", "A") if edits == 1 else "\n".join(copy))
    passage = " ".join(rng.choices(vocabulary, k=WINDOW + 5))
    texts += [f"{rng.choice(vocabulary)} {passage}\t{rng.choice(vocabulary)}" for _ in range(5)]
    texts += [None, "", " \n ", "one", "one", "to " * 80, " ".join(rng.choices(vocabulary, k=40_000))]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "x", "x", "x", "x", "x") for i, t in odd_texts()], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def components(links: dict[int, set[int]]) -> dict[int, int]:
    out: dict[int, int] = {}
    for i in sorted(links):
        reached = [i] if i not in out else []
        while reached:
            j = reached.pop()
            if j not in out:
                out[j] = i
                reached += links[j]
    return out


def test_near_duplicates_equal_brute_force(docs):
    sets = {}
    for i, text in odd_texts():
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = set(zip(*(w[k:] for k in range(5)))) if len(w) >= 5 else {tuple(w)} - {()}
    links = {i: {j for j, b in sets.items() if a and 100 * len(a & b) >= 75 * len(a | b)} for i, a in sets.items()}
    expected = components({i: x | {i} for i, x in links.items()})
    found = near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} \
        == {i: (len(sets[i]), c, c == i) for i, c in expected.items()}


@pytest.mark.parametrize("count", [1 << 16, 1 << 17])
def test_shingles_of_a_batch_that_ends_with_an_empty_text(count):
    texts = pa.array([" ".join(["a"] * (count - 1)), "b", ""])
    assert [len(s) for s in shingle_sets(texts)] == [1, 1, 0]


def test_near_duplicates_of_texts_without_an_id_are_linked(spark):
    text = [f"word{i}" for i in range(80)]
    first, second, third = (" ".join(text[a:a + 40]) for a in (0, 3, 6))  # the first and third meet by the second only
    rows = [(None, first), (1, first), (None, second), (None, second), (2, third), (3, "another text")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 1), (0, 1), (0, 1), (1, 1), (2, 1), (3, 3)]


def test_repeated_passages_equal_brute_force(docs):
    starts: dict[tuple, int] = {}
    for _, text in odd_texts():
        w = words(text)
        for k in range(len(w) - WINDOW + 1):
            starts[tuple(w[k:k + WINDOW])] = starts.get(tuple(w[k:k + WINDOW]), 0) + 1
    found = {r.doc_id: r for r in without_repeated_passages(docs).collect()}
    for i, text in odd_texts():
        w = words(text)
        gone = {k + j for k in range(len(w) - WINDOW + 1) if starts[tuple(w[k:k + WINDOW])] > 1 for j in range(WINDOW)}
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone))
        assert words(found[i].text) == [x for k, x in enumerate(w) if k not in gone]
        assert gone or found[i].text == text


def test_packing_is_a_round_trip_with_little_padding(docs):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = sorted(pack_documents(docs.coalesce(1), path).collect(), key=lambda r: (r.doc_id, r.start))
    for i, text in odd_texts():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        mine = [r for r in rows if r.doc_id == i]
        assert b"".join(bytes(r.ids) for r in mine) == ids
        assert all(r.ids_crc32 == zlib.crc32(r.ids) and 4 * r.doc_tokens == len(ids) for r in mine)
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 1024 and len(filled) == -(-sum(filled.values()) // 1024)


def test_subword_ids_equal_the_library(docs):
    import sentencepiece

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    extra = docs.limit(1).withColumn("text", F.explode(F.array(*map(F.lit, ["a  b\n\tc é ﬁ", " x ", "   ", "漢字 🙂"]))))
    texts = docs.union(extra)
    for r in decode_texts(encode_texts(texts, path), path).union(encode_texts(texts, path, read_back=True)).collect():
        assert r.ids == (None if r.text is None else library.encode(r.text))
        assert r.decoded == r.text


@pytest.mark.parametrize("text, kind, found", [
    ("mail a.b@c.example.org now", "email", "a.b@c.example.org"), ("at 10.0.0.255.", "ip", "10.0.0.255"),
    ("pay 4111 1111 1111 1111", "card", "4111 1111 1111 1111"), ("ring +1 (555) 010-9999", "phone", "+1 (555) 010-9999"),
    ("jane (at) example [dot] com", "email", "jane (at) example [dot] com"),
    ("bob at mail dot example dot org", "email", "bob at mail dot example dot org"),
    ("ｊ@ｅｘａｍｐｌｅ.ｃｏｍ", "email", "ｊ@ｅｘａｍｐｌｅ.ｃｏｍ"), ("x@exa​mple.com", "email", "x@exa​mple.com"),
    ("plus four four two zero seven nine four six zero nine", "phone", "plus four four two zero seven nine four six zero nine"),
    ("to anna.schmіdt@example.com", "email", "anna.schmіdt@example.com"),  # made up, with a Cyrillic letter
    ("ring +44 20 seven nine four six 0958", "phone", "+44 20 seven nine four six 0958"),
    ("pay 4111 1111 1111 one one one one", "card", "4111 1111 1111 one one one one"),
    ("at one nine two dot one six eight dot one dot one", "ip", "one nine two dot one six eight dot one dot one"),
    ("pay ４111 1111 1111 1111 one day", "card", "４111 1111 1111 1111"),
])
def test_personal_data_is_found_in_place(text, kind, found):
    assert (kind, found) in {(k, text[a:b]) for k, a, b, _ in all_spans(text)}
    assert redacted(text, all_spans(text)) == text.replace(found, f"[{kind.upper()}]")


@pytest.mark.parametrize("text", ["meet at example.com", "the dot product", "1.2.3.256", "4111 1111 1111 1112", "+1 23",
                                  "a@b", "one two three", "1" * 50_000 + ".", "a" * 50_000 + "@" * 500])
def test_other_texts_hold_no_personal_data(text):
    assert all_spans(text) == []


def test_learned_operators_on_rows_kept_from_training(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").where("text is not null")
    rows = document_languages(spark, sf001).where("held_out").join(truth, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    insults = [(i, f"plain words {i % 7} " + ("you are an idiot" if i % 2 else "you are a friend")) for i in range(400)]
    made = spark.createDataFrame(insults, "doc_id long, text string")
    model = learn_toxicity(made.where("doc_id < 300"), made.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic"))
    assert all(r.predicted == r.doc_id % 2 for r in score_toxicity(made.where("doc_id >= 300"), model).collect())
    assert document_toxicity(spark, sf001).where("score between 0 and 1").count() == \
        spark.read.parquet(f"{sf001}/documents.parquet").count()


def test_small_languages_are_learned_beside_large_ones(spark):
    made = [(i, f"the weather was good on day {i}", "en") for i in range(3000)] \
        + [(i, f"käännös numero {i} on hyvä", "fi") for i in range(3000, 3005)]
    labelled = spark.createDataFrame(made, "doc_id long, text string, lang string")
    langs, table = learn_filters(labelled, sample=100)
    found = identify_languages(labelled.where("doc_id >= 2990"), langs, table).collect()
    assert [r.lang_pred for r in found] == [r.lang for r in found]


def test_a_hundred_languages_are_learned(spark):
    rng = random.Random(5)
    alphabets = [rng.sample("abcdefghijklmnopqrstuvwxyz", 5) for _ in range(100)]
    made = [(i, " ".join("".join(rng.choices(alphabets[i % 100], k=6)) for _ in range(25)), f"l{i % 100:02}")
            for i in range(2000)]
    labelled = spark.createDataFrame(made, "doc_id long, text string, lang string")
    langs, tables = learn_filters(labelled)
    found = identify_languages(labelled, langs, tables).collect()
    assert len(langs) == 100 and np.mean([r.lang_pred == r.lang for r in found]) > 0.97


def test_one_wrong_label_takes_no_trigrams_from_a_language(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(400)]
    made = [(i, " ".join(rng.choices(vocabulary, k=30)), "en") for i in range(600)]
    made.append((600, " ".join(rng.choices(vocabulary, k=600)), "aa"))  # made up: a long text with a wrong label
    labelled = spark.createDataFrame(made, "doc_id long, text string, lang string")
    found = identify_languages(labelled.where("doc_id < 600"), *learn_filters(labelled)).collect()
    assert np.mean([r.lang_pred == "en" for r in found]) > 0.99


def test_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL", 60)
    monkeypatch.setattr(vectors, "BLOCK", 40)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 8)).round(2)
    x[100:200] = x[:100] + rng.normal(size=(100, 8)) * 0.15
    x[200:240] = 2 * x[0]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [1.0, None] + [0.0] * 6, [float("inf")] * 8]
    made = spark.createDataFrame([(i, [float(c) for c in v] if v is not None else None, 1) if i < 300 else (i, v, 1)
                                  for i, v in enumerate([*x, *odd])], "vec_id long, embedding array<double>, node int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    expected = components({i: set(np.flatnonzero(near[i])) for i in range(300)}) | {i: i for i in range(300, 305)}
    rows = {r.vec_id: r for r in vectors.similar_vectors(made).collect()}
    assert {i: r.component_id for i, r in rows.items()} == expected
    assert [rows[i].n_links for i in range(305)] == [*(near.sum(axis=1) - 1), 0, 0, 0, 0, 0]

    monkeypatch.setattr(shards, "SHARD", 100)
    whole = np.floor(64 * np.vstack([x, np.zeros(8)])).astype(int)
    best = top_products.top_products(made, made.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()
    ids = [*range(300), 301]  # the zero vector takes part, the null one does not
    for q in range(0, 300, 20):
        order = [i for i in np.lexsort((ids, -(whole @ whole[q]))) if i != q][:20]
        assert [(r.vec_id, r.score) for r in best if r.query_id == q] == [(ids[i], whole[i] @ whole[q]) for i in order]


def test_best_products_visit_less_than_all_postings(monkeypatch):
    rng = np.random.default_rng(3)
    x = np.floor(64 * rng.normal(size=(20000, 64)) / 8)
    count, visited = np.bincount, []
    monkeypatch.setattr(np, "bincount", lambda at, *args, **kw: visited.append(len(at)) or count(at, *args, **kw))
    index = top_products.Index(x)
    for q in range(0, 20000, 2000):
        rows, scores = index.best(x[q], q)
        order = [i for i in np.lexsort((np.arange(20000), -(x @ x[q]))) if i != q][:20]
        assert rows.tolist() == order and scores.tolist() == (x[order] @ x[q]).tolist()
    assert sum(visited) < 10 * x.size


def test_vectors_of_pivots_that_are_multiples_of_each_other(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL", 10)
    rng = np.random.default_rng(8)
    x = np.repeat(rng.normal(size=(8, 6)), 50, axis=0)
    x = x * rng.uniform(0.1, 9, size=(400, 1)) * (1 + 0.05 * rng.normal(size=(400, 6)) * (np.arange(400) % 5 == 0)[:, None])
    made = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert {r.vec_id: r.n_links for r in vectors.similar_vectors(made).collect()} == dict(enumerate(links))


def test_chats_open_a_branch_with_the_quoted_message_and_its_history(spark):
    rows = [(1, 0, "user", "Which tea?"), (1, 1, "assistant", "Green tea.\nOr black."), (1, 2, "user", "Thanks"),
            (1, 3, "assistant", "> > which TEA\n> Green  tea!\nIt has less caffeine."), (1, 4, "user", None),
            (1, 4, "user", None), (2, 0, "user", "> unknown\nHello"), (None, 0, "user", "lost")]
    found = chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    made = {(r.conv_id, r.first_turn): r for r in found.collect()}
    assert made[1, 0].n_messages == 3 and made[1, 0].reply_to is None
    assert made[1, 3].reply_to == 1 and made[1, 3].n_messages == 2
    assert made[1, 3].chat == ("<|user|>\nWhich tea?\n<|end|>\n<|assistant|>\nGreen tea.\nOr black.\n<|end|>\n<|assistant|>\nIt has less caffeine.\n"
                               "<|end|>\n<|user|>\n\n<|end|>\n")
    assert made[2, 0].chat == "<|user|>\nHello\n<|end|>\n" and len(made) == 3


def test_quotes_are_linked_to_the_latest_original(spark):
    made = {2: "ok", 10: "OK", 11: "> ok\nGood.", 12: "ok", 300: "> ok\nFine.", 600: "ok", 601: "> ok\nok"}  # made up
    rows = [(1, turn, "user", made.get(turn, f"turn {turn}")) for turn in range(700)]
    found = chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.first_turn, r.reply_to) for r in found} == {(0, None), (300, 12)}


def test_dialogues_go_back_to_the_first_message(spark):
    rng = random.Random(11)
    answered = {t: rng.randrange(max(0, t - 9), t) if t % 3 == 0 else t - 1 for t in range(1, 600)}
    rows = [(1, t, "user", (f"> line {answered[t]}\n" if t and t % 3 == 0 else "") + f"line {t}") for t in range(600)]
    found = chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    made: dict[int, list[int]] = {}
    for r in sorted(found, key=lambda r: (r.first_turn, r.part)):
        made.setdefault(r.first_turn, []).extend(map(int, re.findall(r"line (\d+)", r.chat)))
    assert len(made) > 100
    for turns in made.values():
        path = [turns[-1]]
        while path[-1]:
            path.append(answered[path[-1]])
        assert turns == path[::-1]


def test_empty_tables_give_empty_results(spark, nothing):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    vector = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [near_duplicates(nothing), without_repeated_passages(nothing), find_personal_data(nothing),
               pack_documents(nothing, os.path.join(TOKENIZERS, "byte_bpe_50k.json")),
               identify_languages(nothing, *learn_filters(nothing)), score_toxicity(nothing, learn_toxicity(nothing, none)),
               vectors.similar_vectors(vector), top_products.top_products(vector, vector),
               encode_texts(nothing, os.path.join(TOKENIZERS, "piece_bpe_32k.model")),
               chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))]
    assert [r.count() for r in results] == [0] * len(results)

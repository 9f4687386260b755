"""Each stage of the corpus pipeline on odd rows, and all of them together. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

OTHERS = ("score", "lang_pred", "row", "n_words", "n_removed", "spans", "node", "n chars")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in OTHERS)
STAGES = dict(corpus_pipeline.STAGES)
RNG = random.Random(6)
WORDS = ["".join(RNG.choices("abcdefghij", k=RNG.randint(2, 7))) for _ in range(3000)]


def plain(count: int) -> str:
    return " ".join(RNG.choices(WORDS, k=count))


PASSAGE, LONG, COPIED = plain(60), plain(60_000), plain(50)
TEXTS = {1: plain(40), 2: None, 3: "", 4: " \n", 5: LONG, 6: COPIED, 7: COPIED, 8: COPIED + " more", 9: f"{plain(40)} {PASSAGE}",
         10: f"{PASSAGE} {plain(40)}", 11: "write to ann@example.com", 12: "日本語のテキスト" * 3000, 13: "one", 14: "12 34"}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i < 12 else None, "s", len(t or ""), *OTHERS) for i, t in TEXTS.items()]
    rows += [rows[0]] * 3 + [(None, TEXTS[13], "en", None, None, *OTHERS), (None, None, None, None, None, *OTHERS)]
    return spark.createDataFrame(rows, SCHEMA)


def ran(spark, docs, name: str) -> list:
    done = STAGES[name](spark, docs, "")
    assert done.columns == docs.columns
    rows = done.collect()
    assert all(tuple(r[5:]) == OTHERS for r in rows)
    return rows


def test_language_keeps_texts_in_known_languages(spark, docs):
    kept = ran(spark, docs, "language")
    assert {r.doc_id for r in kept} >= {1, 5, 6, 7, 8, 9, 10, 11} and not {r.doc_id for r in kept} & {2, 3, 4, 12, 14}
    assert sum(r.doc_id == 1 for r in kept) == 4 and all(r.text == TEXTS[r.doc_id or 13] for r in kept)


def test_near_duplicates_keep_one_document_of_each_group(spark, docs):
    kept = ran(spark, docs, "near duplicates")
    ids = [r.doc_id for r in kept if r.doc_id is not None]
    assert sorted(ids) == [i for i in TEXTS if i not in (7, 8)]


def test_repeated_passages_are_cut(spark, docs):
    rows = {r.doc_id: r for r in ran(spark, docs.where("doc_id not in (1, 6, 7, 8)"), "repeated passages")}
    assert all((r.text == TEXTS[i]) == (i not in (9, 10)) for i, r in rows.items())
    assert rows[9].text.split() == TEXTS[9].split()[:40] and rows[10].text.split() == TEXTS[10].split()[60:]
    assert rows[9].n_chars == len(rows[9].text) < len(TEXTS[9]) / 2


def test_personal_data_is_replaced(spark, docs):
    rows = ran(spark, docs, "personal data")
    assert len(rows) == docs.count()
    assert {r.text for r in rows if r.doc_id == 11} == {"write to [EMAIL]"}
    assert all(r.text == TEXTS[r.doc_id] for r in rows if r.doc_id not in (None, 11))


def test_packing_takes_every_row(spark, docs):
    rows = STAGES["packing"](spark, docs, "").collect()
    assert sum(r.start == 0 for r in rows) == docs.count() and {r.doc_id for r in rows} == {*TEXTS, None}


def test_empty_tables_stay_empty(spark, docs):
    for stage in STAGES.values():
        assert stage(spark, docs.where("false"), "").count() == 0


def test_the_whole_pipeline_runs(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).count() > 0

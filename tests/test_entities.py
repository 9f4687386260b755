"""Entity resolution against a direct Python statement of its rules."""

from __future__ import annotations

import random
from difflib import SequenceMatcher

import pytest

from chainring.operators.entities import (
    TYPE_ALIASES, band_candidates, entity_resolution_recall, normalize_probes, promising_candidates,
    promising_rare_gram_candidates, rare_gram_candidates, resolve_entities,
)

# Made-up dictionary values and typed names.
DICTIONARY = [
    ("customer_name", "Chiara Abernathy"), ("customer_name", "Chiara Ximénez"),
    ("customer_name", "Priya Montague"), ("customer_name", "PRIYA MONTAGUE"),
    ("customer_name", "Freeman Corporation"), ("customer_name", "Zoë Sandoval"),
    ("customer_name", "42"), ("vendor_name", "Durant Bearings"), ("vendor_name", "Lumo"),
    ("vendor_name", "Lumo Cycles"), ("territory_name", "Pacific Coast"),
    ("territory_name", "Gulf"), ("product_name", "Brannoc Helmet, Teal"),
    ("product_name", "Brannoc Helmet, Sand"), ("shift_name", "Early"),
]
PROBES = [
    ("p1", "s1", "customer_full_name", "chiara abernathy"), ("p2", "s1", "Customer_Name", "Chiara Abernaty"),
    ("p3", "s1", "customer_name", "freeman"), ("p4", "s2", "vendor_name", "LUMO"),
    ("p5", "s2", "vendor_name", "Lumo Cyc"), ("p6", "s2", "sales_territory_name", "Pcaific Coast"),
    ("p7", "s2", "territory_name", "zzqx"), ("p8", "s3", "unknown_col", "Gulf"),
    ("p9", "s3", "", "Gulf"), ("p10", "s3", "customer_name", "42.0"),
    ("p11", "s3", "product_name", "Brannoc Helmet"), ("p12", "s3", "shift_name", "Erly "),
    ("p13", "s3", "customer_name", "Priya"), ("p14", "s4", "customer_name", "Zoe Sandoval"),
    ("p15", "s4", "territory_name", None),
]


def brute_force(entity_name, entity_value):
    kind = TYPE_ALIASES.get((entity_name or "").lower())
    if kind is None:
        return ("not_found", None, None, None, None)
    try:
        f = float(entity_value)
        p = str(int(f)).lower() if f.is_integer() else str(entity_value).lower()
    except (TypeError, ValueError):
        p = str(entity_value).lower()
    values = sorted(v for k, v in DICTIONARY if k == kind)
    exact = [v for v in values if v.lower() == p]
    if exact:
        return ("success", "exact_match", 1.0, exact[0], None)
    high, medium = [], []
    for v in values:
        lc = v.lower()
        raw = SequenceMatcher(None, p, lc).ratio()
        if (p in lc or lc in p) and raw >= 0.5:
            high.append((max(raw, 0.85), raw, v))
        elif raw >= 0.6:
            high.append((raw, raw, v))
        elif raw >= 0.4:
            medium.append((raw, v))
    if high:
        best = sorted(high, key=lambda x: (-x[0], -x[1], x[2]))[0]
        return ("success", "high_confidence", best[0], best[2], None)
    if medium:
        opts = sorted(medium, key=lambda x: (-x[0], x[1]))[:5]
        return ("needs_clarification", "medium_confidence", opts[0][0], None,
                tuple((v, s) for s, v in opts))
    return ("not_found", "no_match", None, None, None)


@pytest.fixture(scope="module")
def inputs(spark):
    d = spark.createDataFrame(DICTIONARY, "entity_type string, value string")
    d = d.selectExpr("entity_type", "value", "lower(value) AS value_lc")
    probes = spark.createDataFrame(
        PROBES, "probe_id string, session_id string, entity_name string, entity_value string")
    return probes, d


def _as_tuple(r):
    opts = None if r.options is None else tuple((o.value, o.similarity) for o in r.options)
    return (r.status, r.phase, r.confidence, r.matched_value, opts)


def test_resolution_matches_brute_force(inputs):
    probes, d = inputs
    got = {r.probe_id: r for r in resolve_entities(probes, d).collect()}
    assert set(got) == {p[0] for p in PROBES}
    for pid, _, name, value in PROBES:
        want = brute_force(name, value)
        have = _as_tuple(got[pid])
        assert have[:2] == want[:2], (pid, have, want)
        assert have[3] == want[3], (pid, have, want)
        if want[2] is not None:
            assert have[2] == pytest.approx(want[2]), pid
        if want[4] is not None:
            assert [v for v, _ in have[4]] == [v for v, _ in want[4]]


def test_few_candidates_are_scored_and_none_is_missed(spark):
    # Made-up names of few letters, so that many pairs are alike.
    rng = random.Random(4)
    names = sorted({"".join(rng.choices("abcde ", k=rng.randint(2, 14))) for _ in range(400)})
    typed = ["".join(c for c in rng.choice(names) if rng.random() > 0.1) + rng.choice(["", "x", "\U0001f642"])
             for _ in range(60)] + ["zzz", "aaaa", "a" * 40, ""]
    probes = spark.createDataFrame([(str(i), "s", "customer_name", t) for i, t in enumerate(typed)],
                                   "probe_id string, session_id string, entity_name string, entity_value string")
    known = spark.createDataFrame([("customer_name", n, n) for n in names],
                                  "entity_type string, value string, value_lc string")
    best_first, every = (sorted(map(str, resolve_entities(probes, known, candidates=how).collect()))
                         for how in (promising_candidates, band_candidates))
    assert best_first == every
    keys = normalize_probes(probes).select("entity_type", "p").distinct()
    assert promising_candidates(keys, known).count() < band_candidates(keys, known).count() / 10
    few, blocked = (sorted(map(str, resolve_entities(probes, known, candidates=how).collect()))
                    for how in (promising_rare_gram_candidates, rare_gram_candidates))
    assert few == blocked
    assert promising_rare_gram_candidates(keys, known).count() < rare_gram_candidates(keys, known).count() / 4


def test_blocked_resolution_is_a_sound_subset(inputs):
    probes, d = inputs
    full = {r.probe_id: r for r in resolve_entities(probes, d).collect()}
    blocked = {r.probe_id: r for r in resolve_entities(
        probes, d, candidates=rare_gram_candidates).collect()}
    assert set(full) == set(blocked)
    for pid, f in full.items():
        b = blocked[pid]
        if f.phase in ("exact_match", None):
            assert _as_tuple(b) == _as_tuple(f)
        if b.confidence is not None and f.confidence is not None:
            assert b.confidence <= f.confidence + 1e-12


def test_verified_context_orders_first_confirmations(spark):
    import datetime as dt

    from chainring.operators.entities import verified_context
    from tests.helpers import make_root

    def terr(i, name):
        return {"territory_id": i, "name": name, "country_region_code": "US", "group_name": "G",
                "sales_ytd": None, "sales_last_year": None, "cost_ytd": None, "cost_last_year": None,
                "modified_date": dt.datetime(2020, 1, 1)}

    def probe(doc, session, ts, kind, value):
        # A made-up entity check issued by an agent.
        args = '{"entity_name": "%s", "entity_value": "%s"}' % (kind, value)
        return {"doc_id": doc, "event_id": doc, "document_type": "adk_event", "session_id": session,
                "author": "sales_agent", "ts_epoch": ts,
                "content": {"role": "model", "parts": [{"text": None, "function_call": {
                    "id": "c-" + doc, "name": "verify_entity_in_dataframe", "args_json": args},
                    "function_response": None}]},
                "ingested_at": dt.datetime.fromtimestamp(ts, dt.timezone.utc)}

    log = [probe("a", "s1", 30.0, "territory_name", "north"), probe("b", "s1", 10.0, "territory_name", "Southh"),
           probe("c", "s1", 20.0, "territory_name", "NORTH"), probe("d", "s2", 5.0, "shift_name", "x"),
           probe("e", "s1", 40.0, "Customer", "north")]
    root = make_root(spark, {"sales_territory": [terr(1, "North"), terr(2, "South")],
                             "session_log": log})
    rows = {r.session_id: r for r in verified_context(spark, root).collect()}
    assert set(rows) == {"s1"}
    assert rows["s1"].territories == ["South", "North"]
    assert rows["s1"].all_entities == ["South", "North"] and rows["s1"].customers == []


def test_blocked_resolution_keeps_most_high_confidence_matches(spark, sf001):
    from pyspark.sql import functions as F

    from chainring.operators.entities import entity_resolution, entity_resolution_blocked
    full = entity_resolution(spark, sf001).alias("f")
    blocked = entity_resolution_blocked(spark, sf001).alias("b")
    j = full.join(blocked, "probe_id")
    assert j.count() == full.count() == blocked.count()
    high = j.filter(F.col("f.phase") == "high_confidence")
    kept = high.filter((F.col("b.phase") == "high_confidence")
                       & (F.col("b.matched_value") == F.col("f.matched_value"))).count()
    assert kept >= 0.95 * high.count()
    assert j.filter(F.col("b.confidence") > F.col("f.confidence") + 1e-12).count() == 0
    same = ["entity_name", "entity_value", "session_id"]
    assert j.filter(" OR ".join(f"NOT (f.{c} <=> b.{c})" for c in same)).count() == 0


def test_blocked_resolution_keeps_most_matches(spark, sf001):
    rows = entity_resolution_recall(spark, sf001).collect()
    assert all(r.recall == r.kept_count / r.high_confidence_count for r in rows)
    assert sum(r.kept_count for r in rows) >= 0.95 * sum(r.high_confidence_count for r in rows) > 0

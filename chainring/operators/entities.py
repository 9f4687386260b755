"""Entity dictionary and fuzzy entity resolution as distributed joins.

Names typed in chat (the probes) are resolved against a dictionary of known
values of twelve entity types, tier by tier:

1. exact: case-insensitive equality, an equi-join;
2. fuzzy: the gestalt ratio against the type's values, raised to at least 0.85
   for substring pairs scoring 0.5 or more; the best score of 0.6 or more wins;
3. options: otherwise up to five candidates scoring in [0.4, 0.6);
4. no match.

Candidate generation is lossless: a ratio of 0.4 needs the longer string to be
at most four times the shorter, so each probe joins only dictionary values in
that length band. The band is an equi-join on geometric length buckets plus a
salt that spreads a type's values (customers dominate) over many tasks.

Scoring is best-first, since the ratio needs Python. The characters that two
strings share bound their score from above, and Spark compares them as sets
of bits for every pair. A few promising candidates of each probe are scored first; what they
reach is the least that another candidate's bound must reach to be scored too.
Pairs below it are dropped where they are joined, before any shuffle or sort.
The best candidate is picked with a partial aggregation and the options with a
row-number limit that Spark applies before the shuffle, so no probe's
candidates are ever gathered in one place.
"""

from __future__ import annotations

import math
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainring.functions.columns import full_name
from chainring.functions.similarity import gestalt_ratio
from chainring.plans.views import views
from chainring.session import checkpoint_dir, scratch_path

# Column names users pass, mapped (ignoring case) to the dictionary's types.
TYPE_ALIASES = {
    "customer_name": "customer_name", "customer_full_name": "customer_name",
    "salesperson_name": "salesperson_name", "salesperson_full_name": "salesperson_name",
    "territory_name": "territory_name", "sales_territory_name": "territory_name",
    "employee_name": "employee_name", "employee_full_name": "employee_name",
    "product_name": "product_name", "product_category": "product_category",
    "product_subcategory": "product_subcategory", "vendor_name": "vendor_name",
    "department_name": "department_name", "location_name": "location_name",
    "model_name": "model_name", "shift_name": "shift_name",
}

EXACT, HIGH, MEDIUM = 1.0, 0.60, 0.40
SUBSTRING_FLOOR, SUBSTRING_BOOST = 0.50, 0.85
MAX_OPTIONS = 5
LENGTH_RATIO = 4          # 2M/(a+b) >= 0.4 implies max(a, b) <= 4 min(a, b)
BUCKET_BASE = 1.25        # geometric width of a length bucket
DEFAULT_SALTS = 32
FIRST_SCORED = 8          # candidates of a probe that are scored before the rest is ruled out


def entity_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-empty known values per entity type, with a lower-cased copy."""
    v = views(spark, root)
    t = v.t
    dept = t.employee_master.select(F.inline("department_history"))
    sources = [
        ("customer_name", v.customers_master().select(F.col("customer_name").alias("value"))),
        ("salesperson_name", v.salesperson_master().select(
            F.col("salesperson_name").alias("value"))),
        ("territory_name", t.sales_territory.select(F.col("name").alias("value"))),
        ("product_name", t.product_master.select(F.col("name").alias("value"))),
        ("product_category", t.product_master.select(F.col("category_name").alias("value"))),
        ("product_subcategory", t.product_master.select(
            F.col("subcategory_name").alias("value"))),
        ("model_name", t.product_master.select(F.col("model_name").alias("value"))),
        ("location_name", t.product_master.select(
            F.explode("inventory.location_name").alias("value"))),
        ("vendor_name", t.purchase_order_line.select(F.col("vendor_name").alias("value"))),
        ("employee_name", v.employees_master().select(F.col("employee_name").alias("value"))),
        ("department_name", dept.select(F.col("department_name").alias("value"))),
        ("shift_name", dept.select(F.col("shift_name").alias("value"))),
    ]
    parts = [df.select(F.lit(kind).alias("entity_type"), "value") for kind, df in sources]
    d = reduce(DataFrame.unionByName, parts)
    d = d.filter(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    return d.withColumn("value_lc", F.lower("value"))


def stored_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The dictionary, written to the shared checkpoint folder and read again.

    A resolution joins it several times, which would repeat its twelve scans.
    """
    path = scratch_path(spark, f"entity-dictionary-{uuid.uuid4().hex}")
    entity_dictionary(spark, root).write.parquet(path)
    return spark.read.parquet(path)


def dictionary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Values per entity type, plus a total row with a null type."""
    return entity_dictionary(spark, root).rollup("entity_type").agg(
        F.count(F.lit(1)).alias("value_count"))


def probes_from_log(spark: SparkSession, root: str) -> DataFrame:
    """Entity checks requested in chat: one row per call id, with event time."""
    log = views(spark, root).t.session_log
    parts = log.select("session_id", "ts_epoch", F.explode("content.parts").alias("p")).filter(
        F.col("p.function_call.name") == "verify_entity_in_dataframe")
    calls = parts.select(
        F.col("p.function_call.id").alias("probe_id"), "session_id", "ts_epoch",
        F.get_json_object("p.function_call.args_json", "$.entity_name").alias("entity_name"),
        F.get_json_object("p.function_call.args_json", "$.entity_value").alias("entity_value"))
    # Repeated deliveries carry the same call id: keep one, the earliest.
    first = F.min_by(F.struct("session_id", "ts_epoch", "entity_name", "entity_value"),
                     F.struct(F.col("ts_epoch"), F.col("session_id")))
    return calls.filter(F.col("probe_id").isNotNull()).groupBy("probe_id").agg(
        first.alias("c")).select("probe_id", "c.*")


def normalize_probes(probes: DataFrame) -> DataFrame:
    """Add the dictionary type and the lower-cased probe text `p`.

    An integral number is written as an integer ('42.0' becomes '42').
    """
    alias_map = F.create_map(*[F.lit(x) for kv in TYPE_ALIASES.items() for x in kv])
    written = F.col("entity_value").rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    num = F.when(written, F.col("entity_value").try_cast("double"))
    integral = num.isNotNull() & (num == F.rint(num)) & (F.abs(num) < 1e38)
    text = F.when(integral, num.try_cast("decimal(38,0)").cast("string")).otherwise(
        F.col("entity_value"))
    return probes.withColumn("entity_type", F.try_element_at(alias_map, F.lower("entity_name"))) \
        .withColumn("p", F.lower(text))


def _bucket(length: Column) -> Column:
    return F.floor(F.log(BUCKET_BASE, length.cast("double"))).cast("int")


def with_characters(frame: DataFrame, text: str, name: str) -> DataFrame:
    """Add the length of a text column and the set of its characters, as bits of two longs.

    A character has a bit for each of its first four repeats in its class (its
    code modulo 32); the repeats after those are counted in a column of their own.
    """
    codes = frame.withColumn("_codes", F.sort_array(F.transform(F.split(text, ""), lambda c: F.ascii(c) % 32)))
    bits = codes.withColumn("_bits", F.expr(
        "filter(transform(_codes, (c, i) -> if(i + 1 - array_position(_codes, c) < 4, "
        "cast(4 * c + i + 1 - array_position(_codes, c) AS int), -1)), b -> b >= 0)"))
    return bits.select(*frame.columns, F.length(text).alias(f"{name}len"), *[
        F.expr(f"aggregate(filter(_bits, b -> b DIV 64 = {k}), 0L, (m, b) -> m | shiftleft(1L, b % 64))")
        .alias(f"{name}{k}") for k in (0, 1)], (F.size("_codes") - F.size("_bits")).alias(f"{name}more"))


def _bound() -> Column:
    """The highest score that a (probe, value) pair can have by the characters it shares."""
    shared = F.bit_count(F.col("p0").bitwiseAND(F.col("v0"))) + F.bit_count(
        F.col("p1").bitwiseAND(F.col("v1"))) + F.least("pmore", "vmore")
    ratio = 2.0 * shared / (F.col("plen") + F.col("vlen"))
    # Only a text whose characters are all shared can be part of the other one.
    return F.when((shared >= F.least("plen", "vlen")) & (ratio >= SUBSTRING_FLOOR),
                  F.greatest(ratio, F.lit(SUBSTRING_BOOST))).otherwise(ratio)


def _contained() -> Column:
    return F.col("value_lc").contains(F.col("p")) | F.col("p").contains(F.col("value_lc"))


def band_candidates(probes: DataFrame, dictionary: DataFrame,
                    salts: int = DEFAULT_SALTS) -> DataFrame:
    """Every (probe, value) pair of one type whose lengths are within the band.

    Lossless for scores >= 0.4. Joined on (type, length bucket, salt): probes
    are replicated over the buckets their band spans and over the salts. If the
    probes have a column `least`, pairs that can't score as high are left out.
    """
    lo = F.greatest(F.lit(1), F.ceil(F.length("p") / LENGTH_RATIO)).cast("int")
    hi = (F.length("p") * LENGTH_RATIO).cast("int")
    pr = with_characters(probes, "p", "p").withColumn("bucket", F.explode(F.sequence(_bucket(lo), _bucket(hi))))
    pr = pr.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    d = with_characters(dictionary.select("entity_type", "value", "value_lc"), "value_lc", "v") \
        .withColumn("bucket", _bucket(F.col("vlen"))).withColumn("salt", F.pmod(F.hash("value"), F.lit(salts)))
    # The join multiplies rows (every probe meets its band), so its partition
    # count is pinned to the session's shuffle parallelism rather than sized
    # by the small inputs.
    n = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["entity_type", "bucket", "salt"]
    return _possible(pr.repartition(n, *keys).join(d.repartition(n, *keys), keys, "inner"))


def _possible(pairs: DataFrame) -> DataFrame:
    """The pairs within the length band and, if their probes have a `least` score, able to reach it."""
    band = (F.col("vlen") <= F.col("plen") * LENGTH_RATIO) & (F.col("plen") <= F.col("vlen") * LENGTH_RATIO)
    if "least" in pairs.columns:
        band &= _bound() >= F.col("least")
    return pairs.filter(band).select("entity_type", "p", "value", "value_lc", _bound().alias("bound"))


def score_candidates(pairs: DataFrame) -> DataFrame:
    """Raw and boosted gestalt scores of (probe, value) pairs (exact from 0.4 up)."""
    s = pairs.sortWithinPartitions("value_lc").withColumn(
        "raw", gestalt_ratio(F.col("p"), F.col("value_lc")))
    sub = _contained()
    boosted = F.when(sub & (F.col("raw") >= SUBSTRING_FLOOR),
                     F.greatest(F.col("raw"), F.lit(SUBSTRING_BOOST))).otherwise(F.col("raw"))
    return s.withColumn("score", boosted).withColumn(
        "high", sub & (F.col("raw") >= SUBSTRING_FLOOR) | (F.col("raw") >= HIGH))


def promising_candidates(probes: DataFrame, dictionary: DataFrame, candidates=band_candidates) -> DataFrame:
    """The (probe, value) pairs of `candidates` that can change the result of their probe.

    A probe with a match of `HIGH` or more needs only values that may score as
    high; any other needs those that may be among its `MAX_OPTIONS` options.
    """
    # The first ones: the best bound in each of a few parts of the dictionary. A
    # bound and the value's number share one long, which Spark aggregates as it joins.
    number = F.pmod(F.xxhash64("value"), F.lit(1 << 40))
    pairs = candidates(probes.withColumn("least", F.lit(MEDIUM)), dictionary)
    first = pairs.groupBy("entity_type", "p", (number % FIRST_SCORED).alias("part")).agg(
        F.max((F.col("bound") * (1 << 20)).cast("long") * (1 << 40) + number).alias("best")) \
        .select("entity_type", "p", (F.col("best") % (1 << 40)).alias("number"))
    first = score_candidates(first.join(dictionary.withColumn("number", number), ["entity_type", "number"]))
    option = F.element_at(F.reverse(F.array_sort(F.collect_list("raw"))), MAX_OPTIONS)
    least = first.groupBy("entity_type", "p").agg(
        F.max(F.when(F.col("high"), F.col("score"))).alias("match"),
        F.when(F.count(F.lit(1)) >= MAX_OPTIONS, option).alias("option")) \
        .select("entity_type", "p", F.coalesce("match", F.greatest(F.lit(MEDIUM), "option")).alias("least")) \
        .checkpoint()
    return candidates(least, dictionary)


def resolve_entities(probes: DataFrame, dictionary: DataFrame,
                     candidates=promising_candidates) -> DataFrame:
    """Resolve probes (probe_id, session_id, entity_name, entity_value) to values."""
    checkpoint_dir(probes.sparkSession)
    norm = normalize_probes(probes)
    keys = norm.filter(F.col("entity_type").isNotNull()).select("entity_type", "p").distinct()
    exact = keys.join(dictionary.select("entity_type", F.col("value_lc").alias("p"), "value"),
                      ["entity_type", "p"], "inner").groupBy("entity_type", "p").agg(
        F.min("value").alias("exact_value"))
    rest = keys.join(exact, ["entity_type", "p"], "left_anti").checkpoint()
    # Only pairs scoring 0.4 or more can be reported. They are written once to
    # the shared checkpoint folder, so the scorer runs once although both the
    # best-match and the options step read its output.
    scored = score_candidates(candidates(rest, dictionary)).filter(
        F.col("raw") >= MEDIUM).checkpoint()
    best = scored.filter("high").groupBy("entity_type", "p").agg(
        F.min_by(F.struct("score", "value"),
                 F.struct(F.negative("score"), F.negative("raw"), F.col("value"))).alias("b"))
    medium = scored.filter(~F.col("high") & (F.col("raw") >= MEDIUM))
    w = Window.partitionBy("entity_type", "p").orderBy(F.desc("raw"), "value")
    opts = (medium.withColumn("rk", F.row_number().over(w)).filter(F.col("rk") <= MAX_OPTIONS)
            .groupBy("entity_type", "p").agg(F.array_sort(F.collect_list(F.struct(
                F.col("rk"), F.col("value"), F.col("raw").alias("similarity")))).alias("o")))
    opts = opts.select("entity_type", "p", F.transform("o", lambda x: F.struct(
        x["value"].alias("value"), x["similarity"].alias("similarity"))).alias("options"),
        F.col("o")[0]["similarity"].alias("top_similarity"))
    res = (norm.join(exact, ["entity_type", "p"], "left")
           .join(best, ["entity_type", "p"], "left")
           .join(opts, ["entity_type", "p"], "left"))
    known = F.col("entity_type").isNotNull()
    is_exact = known & F.col("exact_value").isNotNull()
    is_high = known & ~is_exact & F.col("b").isNotNull()
    is_med = known & ~is_exact & ~is_high & F.col("options").isNotNull()
    return res.select(
        "probe_id", "session_id", "entity_name", "entity_value",
        F.when(is_exact | is_high, "success").when(is_med, "needs_clarification")
        .otherwise("not_found").alias("status"),
        F.when(is_exact, "exact_match").when(is_high, "high_confidence")
        .when(is_med, "medium_confidence").when(known, "no_match").alias("phase"),
        F.when(is_exact, F.lit(EXACT)).when(is_high, F.col("b.score"))
        .when(is_med, F.col("top_similarity")).alias("confidence"),
        F.when(is_exact, F.col("exact_value")).when(is_high, F.col("b.value"))
        .alias("matched_value"),
        F.when(is_med, F.col("options")).alias("options"),
        F.col("entity_type"))


def entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Resolve every entity name typed in chat sessions, exact then fuzzy."""
    out = resolve_entities(probes_from_log(spark, root), stored_dictionary(spark, root))
    return out.drop("entity_type")


def rare_gram_candidates(probes: DataFrame, dictionary: DataFrame, grams: int = 3,
                         q: int = 2) -> DataFrame:
    """Blocking: pair each probe only with values sharing one of its `grams`
    rarest q-grams (by the number of values of the type holding them).

    Lossy by design: a value sharing none of those q-grams is never scored. If
    the probes have a column `least`, nor are those that can't score as high.
    """
    def qgrams(c):
        return F.array_distinct(F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(c) - q + 1, F.lit(1))),
            lambda i: F.substring(c, i, q)))

    post = dictionary.select("entity_type", F.explode(qgrams(F.col("value_lc"))).alias("g"))
    freq = post.groupBy("entity_type", "g").agg(F.count(F.lit(1)).alias("df"))
    pg = probes.select("*", F.explode(qgrams(F.col("p"))).alias("g")).join(freq, ["entity_type", "g"], "inner")
    w = Window.partitionBy("entity_type", "p").orderBy("df", "g")
    chosen = pg.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= grams)
    return _possible(with_characters(chosen, "p", "p").join(
        with_characters(dictionary.select("entity_type", "value", "value_lc"), "value_lc", "v")
        .withColumn("g", F.explode(qgrams(F.col("value_lc")))), ["entity_type", "g"])).distinct()


def promising_rare_gram_candidates(probes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The pairs of `rare_gram_candidates` that can change the result of their probe."""
    return promising_candidates(probes, dictionary, rare_gram_candidates)


def entity_resolution_blocked(spark: SparkSession, root: str) -> DataFrame:
    """Approximate resolution scoring only candidates that share a rare q-gram."""
    out = resolve_entities(probes_from_log(spark, root), stored_dictionary(spark, root),
                           candidates=promising_rare_gram_candidates)
    return out.drop("entity_type")


def entity_resolution_recall(spark: SparkSession, root: str) -> DataFrame:
    """Share of the exact resolver's high-confidence matches that the blocked one keeps, per type."""
    probes, dictionary = probes_from_log(spark, root), stored_dictionary(spark, root)

    def matches(value: str, **how) -> DataFrame:
        return resolve_entities(probes, dictionary, **how).filter(F.col("phase") == "high_confidence").select(
            "probe_id", "entity_type", F.col("matched_value").alias(value))

    both = matches("expected").join(
        matches("found", candidates=promising_rare_gram_candidates).drop("entity_type"), "probe_id", "left")
    return both.groupBy("entity_type").agg(
        F.count(F.lit(1)).alias("high_confidence_count"),
        F.count_if(F.col("found") == F.col("expected")).alias("kept_count")).withColumn(
        "recall", F.col("kept_count") / F.col("high_confidence_count"))


# Lists of the verified context and the entity types each one gathers.
CONTEXT_LISTS = {
    "customers": ("customer_name",), "salespersons": ("salesperson_name",),
    "territories": ("territory_name",), "products": ("product_name",),
    "categories": ("product_category", "product_subcategory"), "vendors": ("vendor_name",),
    "departments": ("department_name",),
}


def verified_context(spark: SparkSession, root: str) -> DataFrame:
    """Per session, the confirmed values in order of first confirmation, by kind.

    Each confirmation is tagged with the lists it belongs to; one aggregation
    finds each value's first confirmation per list and a second gathers a
    session's lists, so the resolution runs once.
    """
    probes = probes_from_log(spark, root)
    res = resolve_entities(probes, stored_dictionary(spark, root)).filter(
        F.col("status") == "success")
    res = res.join(probes.select("probe_id", "ts_epoch"), "probe_id")
    membership = F.create_map(*[x for kind in sorted(set(TYPE_ALIASES.values())) for x in (
        F.lit(kind), F.array(*[F.lit(n) for n, kinds in CONTEXT_LISTS.items() if kind in kinds],
                             F.lit("all_entities")))])
    tagged = res.select("session_id", "matched_value", F.struct("ts_epoch", "probe_id").alias("f"),
                        F.explode(membership[F.col("entity_type")]).alias("list"))
    first = tagged.groupBy("session_id", "list", "matched_value").agg(F.min("f").alias("f"))
    names = list(CONTEXT_LISTS) + ["all_entities"]
    out = first.groupBy("session_id").agg(*[
        F.transform(F.array_sort(F.collect_list(F.when(
            F.col("list") == n, F.struct("f", "matched_value")))),
            lambda x: x["matched_value"]).alias(n) for n in names])
    return out

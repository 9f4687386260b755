"""A Merkle manifest of documents: one root hash, and for each row the proof that it belongs to it.

Rows take their places in their language's tree without being sorted. Their
ids become bits of 64-bit words, merged over all partitions; a directory of
running counts over the words then gives a row's place as the count before its
word plus the bits below its own. Each level of a tree gathers eight
consecutive nodes in an array of slots and hashes it. Proofs come back down
the same arrays, so a row meets only the siblings on its own way to the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainring.llm.tables import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Bits of a word's number that one level of the directory resolves, and its levels (58 bits in all).
DIRECTORY_BITS, DIRECTORY_LEVELS = 15, 4


def digest(*parts: Column | str) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_hash(text: Column | None = None) -> Column:
    """The hash of a row; each field counts as its UTF-8 length, a colon and its value, or '-' for null."""
    values = [(text if text is not None and name == "text" else F.col(name)).cast("string") for name in FIELDS]
    return digest(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                    for v in values))


def _counted(words: DataFrame) -> DataFrame:
    """`words` (tree, word, rows) with `before`, the rows in smaller words of the tree.

    Counts are summed level by level, so no window holds more than 2**15 rows of a tree.
    """
    levels = [words.withColumnRenamed("word", "at")]
    for _ in range(DIRECTORY_LEVELS - 1):
        levels.append(levels[-1].groupBy("tree", F.shiftright("at", DIRECTORY_BITS).alias("at"))
                      .agg(F.sum("rows").alias("rows")))
    above = None
    for level in reversed(levels):
        level = level.withColumn("up", F.shiftright("at", DIRECTORY_BITS) if above is not None else F.lit(0))
        smaller = Window.partitionBy("tree", "up").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
        level = level.withColumn("before", F.coalesce(F.sum("rows").over(smaller), F.lit(0)))
        if above is not None:
            level = level.join(above.select("tree", F.col("at").alias("up"), F.col("before").alias("base")),
                               ["tree", "up"]).withColumn("before", F.col("before") + F.col("base")).drop("base")
        above = level.drop("up")
    return above.withColumnRenamed("at", "word")


def _depth(nodes: str) -> Column:
    """Levels above that many nodes: the octal digits of the last one's place."""
    return F.expr(f"if({nodes} > 1, length(conv({nodes} - 1, 10, 8)), 0)")


def _placed(leaves: DataFrame) -> DataFrame:
    """`leaves` (tree, doc_id, hash, now) with their place in the tree and its depth."""
    # Ids without a value form a word of their own, before all others.
    leaves = leaves.withColumns({
        "word": F.coalesce(F.shiftright("doc_id", 6), F.lit(-2**57 - 1)),
        "bit": F.coalesce(F.col("doc_id").bitwiseAND(F.lit(63)), F.lit(0)).cast("int")})
    words = stored(leaves.groupBy("tree", "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"),
                                                      F.count(F.lit(1)).alias("rows")), "words")
    trees = words.groupBy("tree").agg(F.sum("rows").alias("nodes")).select("tree", _depth("nodes").alias("depth"))
    places = stored(words.join(_counted(words.drop("bits")).drop("rows"), ["tree", "word"]).join(trees, "tree"),
                    "places")
    found = leaves.join(places, ["tree", "word"])
    row = ["tree", "depth", "doc_id", "hash", "now"]
    single = found.where("rows = bit_count(bits)") \
        .select(*row, F.expr("before + bit_count(bits & ~shiftleft(-1L, bit))").alias("place"))

    # Rows that share an id follow their hashes. Equal rows are counted first, and places are
    # summed over hash prefixes, so that one id may hold any share of the rows.
    several = found.where("rows <> bit_count(bits)").groupBy(*row, "word", "before") \
        .agg(F.count(F.lit(1)).alias("copies")).withColumn("prefix", F.substring("hash", 1, 3))
    earlier = Window.partitionBy("tree", "word").orderBy("doc_id", "prefix") \
        .rowsBetween(Window.unboundedPreceding, -1)
    prefixes = several.groupBy("tree", "word", "doc_id", "prefix").agg(F.sum("copies").alias("rows")) \
        .select("tree", "word", F.col("doc_id").alias("id"), F.col("prefix").alias("start"),
                F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("base"))
    smaller = Window.partitionBy("tree", "word", "doc_id", "prefix").orderBy("hash") \
        .rowsBetween(Window.unboundedPreceding, -1)
    several = several.withColumn("first", F.coalesce(F.sum("copies").over(smaller), F.lit(0))).alias("s") \
        .join(prefixes.alias("p"), F.expr("s.tree = p.tree and s.word = p.word and doc_id <=> id and prefix = start")) \
        .select(*(f"s.{c}" for c in row), F.expr("before + base + first").alias("first"), "copies") \
        .withColumn("copy", F.explode(F.expr("sequence(0L, copies - 1)"))) \
        .select(*row, (F.col("first") + F.col("copy")).alias("place"))
    return single.unionByName(several)


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The slot arrays of each level above `nodes` (tree, place, depth, hash, item), and the trees' roots."""
    runs, roots = [], nodes.where("depth = 0").select("tree", "hash")
    for _ in range(nodes.agg(F.max("depth")).first()[0] or 0):
        slots = F.sort_array(F.collect_list(F.struct(F.expr("place & 7").alias("slot"), "hash", "item")))
        nodes = stored(nodes.where("depth > 0")
                       .groupBy("tree", F.shiftright("place", 3).alias("place"), (F.col("depth") - 1).alias("depth"))
                       .agg(slots.alias("slots")).withColumn("hash", digest(F.array_join("slots.hash", ""))), "runs")
        runs.append(nodes)
        nodes = nodes.withColumn("item", F.lit(None))
        roots = roots.unionByName(nodes.where("depth = 0").select("tree", "hash"))
    return runs, roots


def _descend(runs: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The siblings on each lowest node's way up, continued by those that `tops` (tree, way, ...) holds."""
    below, kept = None, [c for c in tops.columns if c not in ("tree", "way")]
    for run in reversed(runs):
        known = run.where("depth = 0").join(tops, "tree")
        if below is not None:
            known = known.unionByName(run.where("depth > 0").join(below.drop("hash", "item"), ["tree", "place"]))
        siblings = F.struct(F.expr("array_join(slice(slots.hash, 1, slot), '')").alias("left"),
                            F.expr("array_join(slice(slots.hash, slot + 2, 8), '')").alias("right"))
        below = known.select("*", F.posexplode("slots").alias("slot", "node")) \
            .select("tree", F.expr("place * 8 + slot").alias("place"), "node.hash", "node.item",
                    F.concat(F.array(siblings), "way").alias("way"), *kept)
    return below


def manifest(docs: DataFrame, text_now: Column | None = None) -> DataFrame:
    """Each row of `docs` (doc_id, source, lang, n_chars, text; others are ignored) with its proof.

    Rows of a language form a tree in the order of doc_id (null first, equal
    ids in the order of their hashes); the languages' roots, in the order of
    lang (null first), form the last tree. Eight consecutive nodes make one
    node of the next level. `text_now` is the text as found today, if it may
    differ. Returns per row: doc_id, leaf, subroot (of its language), root,
    siblings (array of left and right hashes for each level upwards) and
    folded_root, the root that today's text leads to. Nulls are hashed as
    such, repeated rows are separate leaves, and an empty table has no rows.
    """
    # A leading colon keeps the order of languages and puts null, which is empty, first.
    leaves = stored(docs.select(
        F.coalesce(F.concat(F.lit(":"), F.col("lang").cast("string")), F.lit("")).alias("tree"),
        F.col("doc_id").cast("long").alias("doc_id"), leaf_hash().alias("hash"),
        (F.lit(None).cast("string") if text_now is None else
         F.when(~F.col("text").eqNullSafe(text_now), leaf_hash(text_now))).alias("now")), "leaves")
    nodes = stored(_placed(leaves).select("tree", "place", "depth", "hash", F.struct("doc_id", "now").alias("item")),
                   "nodes")
    runs, roots = _climb(nodes)

    # One row per language.
    order = Window.orderBy("tree")
    languages = stored(roots.select(
        F.lit("").alias("tree"), (F.row_number().over(order) - 1).cast("long").alias("place"),
        _depth("count(1) over ()").alias("depth"), "hash", F.col("tree").alias("item")), "languages")
    no_way = F.expr("cast(array() as array<struct<left: string, right: string>>)")
    upper, root = _climb(languages)
    tops = root.select("tree", F.col("hash").alias("root"), no_way.alias("way"))
    below = languages.where("depth = 0").join(tops, "tree").drop("place", "depth")
    if upper:
        below = _descend(upper, tops).drop("place")
    tops = below.select(F.col("item").alias("tree"), F.col("hash").alias("subroot"), "root", "way")

    proofs = nodes.where("depth = 0").join(tops, "tree").drop("depth")
    if runs:
        proofs = proofs.unionByName(_descend(runs, tops))
    return proofs.select(
        "item.doc_id", F.col("hash").alias("leaf"), "subroot", "root", F.col("way").alias("siblings"),
        F.aggregate("way", F.coalesce("item.now", "hash"), lambda h, s: digest(s["left"], h, s["right"]))
        .alias("folded_root"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Proofs of the whole `documents` table, checked against a copy with every third text in lower case.

    proof_sha256 is the hash of all siblings; verified tells whether the copy's row leads to the root.
    """
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate(
        "text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(F.col("text"))
    return manifest(spark.read.parquet(f"{root}/documents.parquet"), changed).select(
        "doc_id", "leaf", "subroot", "root",
        digest(F.array_join(F.transform("siblings", lambda s: F.concat(s["left"], s["right"])), ""))
        .alias("proof_sha256"), "folded_root", F.expr("folded_root = root").alias("verified"))

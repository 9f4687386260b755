"""Language identification with bit-sliced Bloom filters of character trigrams.

One table of `SLOTS` masks holds the filters of up to 63 languages (more take
further tables): bit l of a slot belongs to language l. A trigram's three slots combined by AND give, in one
look-up, every language that has it. A text's hits per language are counted
and corrected for the false positives that the fill of each filter predicts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.llm.words import mix, slices

SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS
#: Languages whose filters share a table of masks.
PER_TABLE = 63
#: Texts to learn from in each language: all, or about this many of a larger one, drawn by a hash.
SAMPLE = 20_000
#: A trigram belongs to a language if this share of its texts has it, and at
#: least a quarter of the largest share that any language has in several texts.
MIN_SHARE, CONTRAST = 0.002, 0.25
#: Shares count this many texts more than a language has, so that a few texts
#: prove little, and only trigrams in so many of its texts displace others.
SMOOTHING, SUPPORT = 20, 3
UNDETERMINED = "und"

_LETTER = None


def _letters() -> np.ndarray:
    global _LETTER
    if _LETTER is None:
        _LETTER = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _LETTER


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased trigrams around each letter, and the bounds of each text's.

    Anything that is no letter counts as the same word boundary.
    """
    lowered = [(t or "").lower() for t in texts]
    codes = np.frombuffer("\n".join(["", *lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint64)
    at = np.flatnonzero(codes)
    grams = mix(codes[at - 1] | codes[at] << np.uint64(21) | codes[at + 1] << np.uint64(42))
    ends = np.cumsum([1, *(len(t) + 1 for t in lowered)])
    return grams, np.searchsorted(at, ends)


def _learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each language have each trigram, per batch."""
    for batch in slices(batches):
        grams, bounds = trigrams(batch.column("text").to_pylist())
        langs = np.array(batch.column("lang").to_pylist(), object)
        own = [np.unique(grams[a:b]) for a, b in zip(bounds, bounds[1:])]
        for lang in set(langs):
            found, times = np.unique(np.concatenate([g for g, x in zip(own, langs) if x == lang]), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(times)],
                names=["lang", "gram", "times"])


def learn_filters(labelled: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages and the tables of their filters from `labelled` (doc_id, text, lang).

    Learns from all rows of a language, or about `sample` of them if it has
    more. What reaches the driver is a table of at most `SLOTS` masks for each
    63 languages. Repeated rows count as often as they come; no labelled text
    gives no language.
    """
    labelled = labelled.where("lang is not null and text is not null")
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
              .collect()}
    langs = sorted(counts)
    if not langs:
        return [], np.zeros((1, SLOTS), np.uint64)
    share = {lang: min(1.0, sample / n) for lang, n in counts.items()}
    limit = F.create_map(*(F.lit(x) for lang in langs for x in (lang, int(share[lang] * (1 << 50)))))
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 50)) < limit[F.col("lang")])
    times = drawn.select("text", "lang").mapInArrow(_learned, "lang string, gram long, times long") \
        .groupBy("gram", "lang").agg(F.sum("times").alias("times"))
    place = F.create_map(*(F.lit(x) for i, lang in enumerate(langs) for x in (lang, i)))
    texts = {r.lang: r.n for r in drawn.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    texts = F.create_map(*(F.lit(x) for lang in langs for x in (lang, texts.get(lang, 0) + SMOOTHING)))
    masks = times.withColumn("share", F.col("times") / texts[F.col("lang")]).groupBy("gram") \
        .agg(F.collect_list(F.struct("share", place[F.col("lang")].alias("place"))).alias("of"),
             F.max(F.when(F.col("times") >= SUPPORT, F.col("share"))).alias("most")) \
        .withColumn("least", F.greatest(F.lit(MIN_SHARE), CONTRAST * F.col("most"))) \
        .select("gram", F.posexplode(F.expr(
            f"transform(sequence(0, {(len(langs) - 1) // PER_TABLE}), t -> aggregate(of, 0L, (m, x) -> "
            f"if(x.share >= least and x.place div {PER_TABLE} = t, m | shiftleft(1L, x.place % {PER_TABLE}), m)))"))
                .alias("part", "mask")).where("mask <> 0")
    slot = f"array(gram & {SLOTS - 1}, shiftrightunsigned(gram, {SLOT_BITS}) & {SLOTS - 1}, " \
           f"shiftrightunsigned(gram, {2 * SLOT_BITS}) & {SLOTS - 1})"
    rows = masks.select(F.explode(F.expr(slot)).alias("slot"), "part", "mask").groupBy("slot", "part") \
        .agg(F.bit_or("mask").alias("mask")).toPandas()
    tables = np.zeros((-(-len(langs) // PER_TABLE), SLOTS), np.uint64)
    tables[rows["part"].to_numpy(np.int64), rows["slot"].to_numpy(np.int64)] = \
        rows["mask"].to_numpy(np.int64).astype(np.uint64)
    return langs, tables


def identify_languages(docs: DataFrame, langs: list[str], tables: np.ndarray) -> DataFrame:
    """`docs` with lang_pred and score; both names are replaced if present.

    lang_pred is the language with most of the text's trigrams, ties to the
    first by name; score is their share, 0 to 1. Null texts and texts without
    a letter get `und` and 0, as does everything if no language was learned.
    Repeated rows stay repeated; an empty table gives no rows.
    """
    docs = docs.drop("lang_pred", "score")
    kind = np.uint8 if len(langs) <= 8 else np.uint64
    shared = docs.sparkSession.sparkContext.broadcast(tables.astype(kind))
    fill = np.array([np.mean(tables[i // PER_TABLE] >> np.uint64(i % PER_TABLE) & np.uint64(1))
                     for i in range(len(langs))]) ** 3

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, last = shared.value, np.uint64(SLOTS - 1)
        for batch in slices(batches):
            grams, bounds = trigrams(batch.column("text").to_pylist())
            slots = [grams >> np.uint64(i * SLOT_BITS) & last for i in range(3)]
            size = np.diff(bounds)
            share = np.zeros((len(size), max(1, len(langs))))
            for i, chance in enumerate(fill):
                if i % PER_TABLE == 0:
                    masks = np.bitwise_and.reduce([tables[i // PER_TABLE][slot] for slot in slots])
                hits = np.concatenate([[0], np.cumsum(masks >> kind(i % PER_TABLE) & kind(1), dtype=np.int64)])
                found = hits[bounds[1:]] - hits[bounds[:-1]]
                share[:, i] = np.clip((found / np.maximum(size, 1) - chance) / max(1e-9, 1 - chance), 0, 1)
            best = share.argmax(axis=1)
            known = (size > 0) & bool(langs)
            yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in batch.schema.names} | {
                "lang_pred": pa.array([langs[b] if k else UNDETERMINED for b, k in zip(best, known)], pa.string()),
                "score": pa.array(np.where(known, share[np.arange(len(best)), best], 0.0))})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(predict, f"{schema}, lang_pred string, score double")


def held_out(parts: int, part: int) -> Column:
    """Rows kept from training: crc32 of doc_id as text, modulo `parts`, is `part`."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each text of `documents`; a fifth of the rows is kept from training."""
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("held_out", held_out(5, 0))
    langs, table = learn_filters(docs.where("not held_out").select("doc_id", "text", "lang"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), langs, table) \
        .select("doc_id", "held_out", "lang_pred", "score")

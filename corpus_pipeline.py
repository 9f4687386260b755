"""From raw documents to packed training sequences.

STAGES lists the steps in order. Each takes (spark, docs, folder of the source
tables) and works on all documents that the step before it kept; all but the
last return the columns of `documents`.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.llm.language import UNDETERMINED, identify_languages, learn_filters
from chainring.llm.near_duplicates import near_duplicates
from chainring.llm.packing import pack_documents
from chainring.llm.personal_data import find_personal_data
from chainring.llm.repeated_passages import without_repeated_passages
from chainring.llm.tables import stored

#: Below this share of known trigrams a text is in none of the learned languages.
MIN_LANGUAGE_SCORE = 0.25
#: The columns that stages work with.
USED = ("doc_id", "text", "lang")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def on_any_columns(stage: Stage) -> Stage:
    """`stage`, with all columns that it doesn't use kept, whatever their names."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        names = [c if c in USED else f"input_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), root).select(*names).toDF(*docs.columns)

    return run


def resized(stage: Stage) -> Stage:
    """`stage`, with n_chars following the text that it changes."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        done = stage(spark, docs, root)
        return done.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else done

    return run


@on_any_columns
def in_known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with text in one of the languages that the labelled documents show."""
    return identify_languages(docs, *learn_filters(docs.select("doc_id", "text", "lang"))) \
        .where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE))


@on_any_columns
def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates."""
    keys = ["doc_id", "text_hash"]
    kept = near_duplicates(docs).where("kept").select(F.struct(*keys).alias("row")).distinct()
    return docs.withColumn("row", F.struct("doc_id", F.xxhash64("text").alias("text_hash"))) \
        .join(kept, "row").dropDuplicates(["row"])


@resized
@on_any_columns
def without_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the long passages that stand in more than one place."""
    return without_repeated_passages(docs)


@resized
@on_any_columns
def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return find_personal_data(docs, redact=True)


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of equal length from all documents."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", in_known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_passages),
    ("personal data", without_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the `documents` table, each written and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), "stage")
    return STAGES[-1][1](spark, docs, root)

"""Prepare a text corpus for training: filter, deduplicate, mix and tokenize.

Each stage takes the documents that the one before left and returns those that
it leaves, with the same columns; the last adds the token ids.  ``run`` writes
every stage's result as Parquet under the session's checkpoint folder and reads
it again, so a stage that fails can start over from there.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, mixing, near_duplicates, quality, repeats
from ledgerline.llm.matches import without
from ledgerline.session import materialize, scratch_dir

#: Documents below this quality score are rejected.
LEAST_QUALITY = 0.3
#: Python tasks are sent so many bytes of documents at a time, or a single longer one.
BATCH_BYTES = 4 << 20

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """The stage with the session's Arrow batches bounded, so that long texts don't fill the executors' memory."""
    @wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return stage(spark, docs, sf_dir)

    return bounded


def packed(docs: DataFrame) -> DataFrame:
    """The documents as ``doc_id``, ``text`` and ``rest``, which holds all columns but the text.

    So the columns that an operator adds can't meet columns of the same names.
    """
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("rest"))


def unpacked(docs: DataFrame, columns: list[str], *more: str) -> DataFrame:
    """The documents with their ``columns`` again, and with columns ``more`` of an operator."""
    return docs.select(*["text" if c == "text" else F.col("rest")[c].alias(c) for c in columns if c not in more], *more)


@in_small_batches
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the line classifier, fitted on ``labels``, rejects.

    Null and empty texts are scored like any other; repeated rows fare alike.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality.fit(docs.select("doc_id", "text"), labels)
    return unpacked(quality.score(packed(docs), model).where(F.col("score") >= LEAST_QUALITY), docs.columns)


@in_small_batches
def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of each group of near duplicates, that of the smallest id.

    Rows are compared by numbers of their own, since several may share an id or
    have none; of equal ids the first row stays, and one without an id only if
    no other has one.  The numbers are written down, as a second reading could
    deal them differently.
    """
    folder = scratch_dir(spark, "numbered")
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    groups = near_duplicates.near_duplicates(numbered.select(F.col("row").alias("doc_id"), "doc.text"))
    ids = numbered.select("row", F.col("doc.doc_id").alias("id"))
    member = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    members = materialize(groups.join(ids, F.col("doc_id") == F.col("row")).select("component_id", member.alias("member")))
    first = members.groupBy("component_id").agg(F.min("member").alias("first"), F.count("*").alias("n")).where("n > 1")
    others = members.join(first, "component_id").where("member.row != first.row").select("member.row")
    return without(numbered, materialize(others), "row").select("doc.*")


@in_small_batches
def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages that occur in several places out of the texts.

    Texts without such passages, null and empty ones too, stay as they are.  A
    row that is repeated loses all passages of at least the length looked for.
    """
    changed = F.col("n_removed") > 0
    left = repeats.remove_repeats(packed(docs)).withColumn("text", F.when(changed, F.col("kept")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        n_chars = F.when(changed, F.length("text")).otherwise(F.col("rest.n_chars")).cast(docs.schema["n_chars"].dataType)
        left = left.withColumn("rest", F.col("rest").withField("n_chars", n_chars))
    return unpacked(left, docs.columns)


@in_small_batches
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some repeatedly, until each source has its share of words.

    A null source is one of its own.  Texts without words are left out; repeated
    rows are taken alike.
    """
    mixed = mixing.mix(packed(docs), F.array("rest.source")).where("copies > 0")
    return unpacked(mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs.columns)


@in_small_batches
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text; ``text`` is what the ids decode to, empty for a null one.

    Columns ``token_ids`` and ``n_tokens`` are replaced.
    """
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = bpe.encode(packed(docs), ranks, keep_text=False, and_back=True)
    return unpacked(tokens.withColumn("text", F.col("decoded").cast("string")), docs.columns, "token_ids", "n_tokens")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over ``documents``; returns the tokenized documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs

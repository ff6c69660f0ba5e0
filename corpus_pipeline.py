"""From raw documents to a mixed, encoded training corpus.

Each stage takes the session, the documents that the stage before left, and
the folder of tables, and returns documents with the same columns; the last
one returns token ids and each document's position in the mix.  A null text
counts as empty, an empty table gives an empty one, and other columns of the
documents go along, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm import bpe_codec, exact_copies, mixing, near_copies, toxicity
from pricelens.llm.queries import held_out, vocabulary_file
from pricelens.session import written
from pricelens.sources.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects; empty and null texts stay."""
    labels = load_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    return docs.where(toxicity.toxicity(F.col("text"), toxicity.learn_from(docs, labels)) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of each text.

    Documents are told by id and text, so different texts under one id stay.
    Of rows that repeat both, one stays.
    """
    text = F.sha2(F.coalesce("text", F.lit("")), 256)
    known = ["_id", "_text"]
    judged = exact_copies.label_copies(docs).select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_text"), "kept")
    kept = judged.where("kept").groupBy(*known).agg(F.count("*").alias("_rows"))
    same = F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_text") == text)
    once = docs.join(kept.where("_rows = 1"), same, "left_semi")
    repeated = docs.join(kept.where("_rows > 1"), same)
    return once.union(repeated.dropDuplicates(known).select(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of each group of similar texts, by five-word shingles.

    Documents are told by a hash of id and text, so different texts under one
    id are compared by themselves.
    """
    named = docs.withColumn("_own", F.xxhash64("doc_id", "text"))
    judged = near_copies.group_near_copies(named, words=5, id_col="_own")
    return named.join(judged.where("not kept").select("_own"), "_own", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in the order of the mix: file by file, each row in its turn."""
    order = mixing.mix_sources(docs)
    return order.repartitionByRange("slot").sortWithinPartitions("slot", "place").select(docs.columns)


def in_written_order(docs: DataFrame) -> DataFrame:
    """Sort documents read from files as they were written, and number them from 0 in `position`.

    Spark reads large files first, so the order has to come from the files' numbers and the rows' places in them.
    """
    rows = docs.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = rows.groupBy("_file").agg(F.count("*").alias("_n"))
    number = F.regexp_extract("_file", r"part-(\d+)", 1).try_cast("long")
    before = Window.orderBy(number, "_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    placed = rows.join(F.broadcast(starts), "_file").select(*docs.columns, (F.col("_start") + F.col("_row")).alias("position"))
    return placed.repartitionByRange("position").sortWithinPartitions("position")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, how many tokens it has, and its position in the mix."""
    ids = in_written_order(docs).select("doc_id", "source", bpe_codec.encode(F.col("text"), vocabulary_file()).alias("token_ids"), "position")
    return ids.select("doc_id", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), "position")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each one's result before the next reads it."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

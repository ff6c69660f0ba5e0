"""Finding documents whose whole texts are the same, without gathering a popular text in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks over which the documents of one text are spread.
SALTS = 16


def label_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document, which document with the same text stays.

    Copies are combined three times, each time comparing whole texts: inside
    each input partition, then among the rows of one text and salt, then
    among the few winners left of each text.  A text shared by a third of all
    rows is thus a handful of rows before it meets in one place.

    Returns one row per input row: the id, `keep_id` (largest id of the
    text), `group_size`, `kept`, `text_sha256`.  A null text counts as the
    empty text.  Rows that repeat an id are counted and marked alike.  An
    empty table gives an empty result; other columns are ignored.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "id", "text", F.unhex(F.sha2("text", 256)).alias("digest"), F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int").alias("salt")
    )
    salted = rows.groupBy("digest", "text", "salt").agg(F.max("id").alias("keep_id"), F.count("*").alias("n"))
    groups = salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    copied = groups.where("group_size > 1").select(
        "digest", "keep_id", "group_size", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    )
    return rows.drop("text").join(copied, ["digest", "salt"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("keep_id").eqNullSafe(F.col("id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )

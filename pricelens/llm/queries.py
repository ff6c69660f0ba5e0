"""The operations of this package over a folder of tables, with production settings.

Each function takes the session and the folder and returns one row per
document (page, query hit) with digests in place of bulky results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import (
    bpe_codec, collocations, exact_copies, mixing, near_copies, neighbours, personal_data, sharding, token_counts, toxicity, url_rules, word_bpe,
)
from pricelens.sources.tables import load_table

VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
URL_RULES = """
    SELECT * FROM VALUES
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
    AS rules(host, path, verdict)
"""


def vocabulary_file(folder: str | None = None) -> bytes:
    """The vocabulary in a folder of tokenizer files, by default the one TOKENIZER_DIR names."""
    return word_bpe.read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents whose labels no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """When each document's turns come in a mix that lifts small sources, which repeat so that the weights hold to the end."""
    return mixing.mix_sources(load_table(spark, folder, "documents").select("doc_id", "source"), repeat=True)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents share four fifths of their two-word shingles, directly or through others."""
    return near_copies.group_near_copies(load_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold personal data or words that give it away."""
    spans = personal_data.find_spans(load_table(spark, folder, "documents"))
    term = personal_data.KINDS.index("term")

    def joined(spans: Column) -> Column:
        kinds = F.array(*map(F.lit, personal_data.KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s.kind), s.start, s.end)), ",")

    def count(kind: int) -> Column:
        # Spark gives a second parameter of the lambda the element's index.
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(personal_data.KINDS) if kind != term]
    base = F.filter("spans", lambda s: s.kind != term)
    return spans.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = load_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used, and by which rule."""
    pages = load_table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, spark.sql(URL_RULES)).select("page_id", "host", "path", "rule", "verdict")


def exact_copy_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each text stays."""
    return exact_copies.label_copies(load_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    both = load_table(spark, folder, "documents").select("doc_id", bpe_codec.round_trip(F.col("text"), vocabulary_file()).alias("both"))
    return both.select("doc_id", "both.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, by a model that has not seen the held-out fifth's labels."""
    documents = load_table(spark, folder, "documents").select("doc_id", "text")
    labels = load_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    model = toxicity.learn_from(documents, labels)
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, and whether it is longer than a context window."""
    text = F.coalesce("text", F.lit(""))
    counted = load_table(spark, folder, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_counts.count_tokens(F.col("text"), vocabulary_file()).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal size in bytes, with equal texts side by side."""
    text = F.coalesce("text", F.lit(""))
    sized = load_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")
    )
    return sharding.shard_records(sized, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(load_table(spark, folder, "documents"))

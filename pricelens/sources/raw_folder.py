"""Reading a raw folder of landed price files into the tables the readers take.

`raw/<hospital_id>/<snapshot>/<name>` becomes a listing shaped like
mrf_files, the chosen CSV files become one row per CSV record with its
cells, and the chosen JSON files become a root row plus one row per item.
Files are opened on the executors; no path reaches the driver.
"""

from __future__ import annotations

import codecs

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.operators.ingest import RawSources
from pricelens.session import shared_dir, written
from pricelens.sources.csv_ranges import read_csv_records
from pricelens.sources.files import select_sources
from pricelens.sources.json_split import CHUNK_BYTES, split_document
from pricelens.sources.open_file import open_file, store

#: Bytes read to tell a file's format; white space may precede a JSON document.
HEAD_BYTES = 4096


def _head_reader():
    def read_heads(paths: pd.Series) -> pd.Series:
        out = []
        for uri in paths:
            with open_file(uri) as stream:
                out.append(stream.read(HEAD_BYTES))
        return pd.Series(out)

    return F.pandas_udf(read_heads, T.BinaryType())


def _folders(batches):
    from pyarrow import fs

    for batch in batches:
        for root in batch["root"]:
            filesystem, path = store(root)
            found = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
            folders = [f.base_name for f in found if f.type == fs.FileType.Directory]
            if folders:  # an empty table has no column types
                yield pd.DataFrame({"root": root, "folder": folders})


def _files(batches):
    from pyarrow import fs

    for batch in batches:
        for root, folder in zip(batch["root"], batch["folder"]):
            filesystem, path = store(f"{root}/{folder}")
            found = [f for f in filesystem.get_file_info(fs.FileSelector(path, recursive=True)) if f.type == fs.FileType.File]
            if not found:
                continue
            yield pd.DataFrame({
                "uri": [f"{root}/{folder}{f.path[len(path.rstrip('/')):]}" for f in found],
                "length": [f.size for f in found],
                "landed_at": pd.Series([f.mtime for f in found], dtype="datetime64[ns, UTC]"),
            })


def list_raw_files(spark: SparkSession, raw_root: str) -> DataFrame:
    """The raw folder as a listing: file_id, hospital_id, snapshot, path, name, length, head, landed_at.

    Each hospital's folder is listed by a task of its own, whatever the
    names of its files; of each file only the first bytes are read.
    """
    root = spark.createDataFrame([(raw_root.rstrip("/"),)], "root string")
    folders = root.mapInPandas(_folders, "root string, folder string").repartition("folder")
    found = folders.mapInPandas(_files, "uri string, length long, landed_at timestamp")
    relative = F.regexp_extract(F.col("uri"), r"/([^/]+/[^/]+/[^/]+)$", 1)
    parts = F.split(relative, "/")
    return found.select(
        F.xxhash64("uri").alias("file_id"),
        F.get(parts, 0).alias("hospital_id"),
        F.get(parts, 1).alias("snapshot"),
        F.concat(F.lit("raw/"), relative).alias("path"),
        F.get(parts, 2).alias("name"),
        "length",
        _head_reader()(F.col("uri")).alias("head"),
        "landed_at",
        "uri",
    )


def _chunks(uri: str):
    decode = codecs.getincrementaldecoder("utf-8")(errors="replace")
    with open_file(uri) as stream:
        while block := stream.read(CHUNK_BYTES):
            yield decode.decode(block)
        yield decode.decode(b"", final=True)


def _split_files(batches):
    for batch in batches:
        for file_id, uri in zip(batch["file_id"], batch["uri"]):
            rows, size = [], 0
            for kind, position, text in split_document(_chunks(uri)):
                rows.append((int(file_id), kind, position, text))
                size += len(text or "")
                if len(rows) >= 1000 or size >= 16 * CHUNK_BYTES:
                    yield pd.DataFrame(rows, columns=["file_id", "kind", "item_no", "text"])
                    rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=["file_id", "kind", "item_no", "text"])


def read_json_documents(spark: SparkSession, listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """JSON files of `listing` as (file_id, root) and (file_id, item_no, item).

    Each file is split while it streams through one executor task, so a
    multi-gigabyte document never becomes one row; the items then spread
    over the cluster like any other rows.
    """
    pieces = written(
        listing.select("file_id", "uri").repartition(F.col("file_id")).mapInPandas(
            _split_files, "file_id bigint, kind string, item_no bigint, text string"
        ),
        "json-pieces",
    )
    roots = pieces.filter(F.col("kind") == "root").select("file_id", F.col("text").alias("root"))
    items = pieces.filter(F.col("kind") == "item").select("file_id", "item_no", F.col("text").alias("item"))
    return roots, items


def raw_sources(spark: SparkSession, registry: DataFrame, raw_root: str) -> RawSources:
    """Everything a run ingests, read from a raw folder: the chosen files only.

    The listing is checkpointed to the shared folder first, so every later
    step sees the same file ids and heads without listing the folder again;
    contents are read for the chosen file of each hospital only, and once.
    """
    shared_dir(spark)
    listing = list_raw_files(spark, raw_root).checkpoint(eager=True)
    chosen = select_sources(registry, listing.drop("uri"))
    picked = listing.join(chosen.select("file_id", "format"), "file_id", "inner")
    csv_records = written(read_csv_records(picked.filter(F.col("format") == "csv")), "csv-records")
    roots, items = read_json_documents(spark, picked.filter(F.col("format") == "json"))
    return RawSources(registry, listing.drop("uri"), csv_records, roots, items)

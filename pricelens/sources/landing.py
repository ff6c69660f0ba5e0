"""Landing downloaded payloads as dated raw files.

Names and paths are column expressions.  Inflating gzip streams and taking a
price file out of a zip archive has no Spark built-in, so that runs in Python
on the executors.  Files are inflated block by block on their way to storage.
"""

from __future__ import annotations

import gzip
import io
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import written
from pricelens.sources.open_file import store

PRICE_MEMBER_SUFFIXES = (".csv", ".json")
BLOCK_BYTES = 1 << 20
#: The longest file name that common stores take.
NAME_BYTES = 255

UNPACKING_ERRORS = (OSError, EOFError, ValueError, RuntimeError, NotImplementedError, zlib.error, zipfile.BadZipFile)
LANDED = "payload_id long, hospital_id string, snapshot string, name string, path string, length long, reason string"


class LandsNothing(Exception):
    """A payload holds no price file; the message is the reason."""


def unpacked(name: str, content: bytes) -> tuple[str, BinaryIO]:
    """The landed name and the bytes of one payload, inflated as they are read."""
    if name.endswith(".gz"):
        return name[: -len(".gz")], gzip.GzipFile(fileobj=io.BytesIO(content))
    if name.endswith(".zip"):
        archive = zipfile.ZipFile(io.BytesIO(content))
        for member in archive.infolist():
            base = member.filename.rsplit("/", 1)[-1]
            if not member.is_dir() and base.lower().endswith(PRICE_MEMBER_SUFFIXES):
                return base, archive.open(member)
        raise LandsNothing("no_price_file_in_zip")
    return name, io.BytesIO(content)


def copy_price_file(name: str, content: bytes, target: BinaryIO) -> tuple[str, int]:
    """Write the price file of one payload to `target`; returns its name and size."""
    broken = "bad_gzip" if name.endswith(".gz") else "bad_zip"
    try:
        landed, stream = unpacked(name, content)
    except UNPACKING_ERRORS as error:
        raise LandsNothing(broken) from error
    if landed in ("", ".", "..") or "\0" in landed or len(landed.encode()) > NAME_BYTES:
        raise LandsNothing("bad_name")
    size = 0
    while True:
        try:
            block = stream.read(BLOCK_BYTES)
        except UNPACKING_ERRORS as error:
            raise LandsNothing(broken) from error
        if not block:
            return landed, size
        target.write(block)
        size += len(block)


def file_name(url: str = "url", hospital_id: str = "hospital_id"):
    """The URL's last '/' segment without its query, else '<hospital>_standardcharges'."""
    last = F.substring_index(F.substring_index(F.col(url), "?", 1), "/", -1)
    return F.when(last != "", last).otherwise(F.concat(F.col(hospital_id), F.lit("_standardcharges")))


def write_landed_files(payloads: DataFrame, raw_root: str) -> DataFrame:
    """Store each payload's price file at `<raw_root>/<hospital>/<snapshot>/<name>`, from the executors.

    Returns one row per payload: what landed where, or the reason why nothing
    did.  A file appears under its name once it is whole, so a task that runs
    again, or another payload of the same name, replaces it.
    """
    root = raw_root.rstrip("/")

    def land(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for payload, hospital, snapshot, name, content in batch.itertuples(index=False):
                filesystem, folder = store(f"{root}/{hospital}/{snapshot}")
                filesystem.create_dir(folder, recursive=True)
                unfinished = f"{folder}/{uuid.uuid4().hex}.part"
                own = (int(payload), hospital, snapshot)
                try:
                    with filesystem.open_output_stream(unfinished) as target:
                        landed, size = copy_price_file(name, content, target)
                except LandsNothing as reason:
                    filesystem.delete_file(unfinished)
                    rows.append((*own, None, None, None, str(reason)))
                    continue
                filesystem.move(unfinished, f"{folder}/{landed}")
                rows.append((*own, landed, f"raw/{hospital}/{snapshot}/{landed}", size, None))
            yield pd.DataFrame(rows, columns=[part.split()[0] for part in LANDED.split(", ")])

    named = payloads.select("payload_id", "hospital_id", F.col("fetched_on").alias("snapshot"), file_name().alias("name"), "content")
    return written(named.mapInPandas(land, LANDED), "landed-files")


def landed_contents(payloads: DataFrame) -> DataFrame:
    """(payload_id, content): the bytes that each payload lands, null if none; for files that fit a row."""

    @F.pandas_udf("binary")
    def content(names: pd.Series, contents: pd.Series) -> pd.Series:
        out = []
        for name, payload in zip(names, contents):
            whole = io.BytesIO()
            try:
                copy_price_file(name, payload, whole)
                out.append(whole.getvalue())
            except LandsNothing:
                out.append(None)
        return pd.Series(out)

    return payloads.select("payload_id", content(file_name(), "content").alias("content"))

"""Streaming jobs: several batches, a restart in between, and the batch result at the end."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from pricelens.operators import marts, scorecard
from pricelens.operators.star import StarSchema
from pricelens.plans.ingest import raw_sources, staged_rows
from pricelens.schema import CANONICAL_SCHEMA
from pricelens.sources.tables import Tables
from pricelens.streaming import ingest as ingest_stream
from pricelens.streaming import scorecard as scorecard_stream
from pricelens.streaming import variation as variation_stream
from pricelens.streaming.sources import stream_table


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def land_chunks(table, folder, start, stop, chunks):
    """Write rows [start, stop) of `table` as `chunks` files with rising modification times."""
    os.makedirs(folder, exist_ok=True)
    step = max(1, (stop - start + chunks - 1) // chunks)
    for i, lo in enumerate(range(start, stop, step)):
        path = os.path.join(folder, f"part-{lo:09d}.parquet")
        pq.write_table(table.slice(lo, min(step, stop - lo)), path)
        os.utime(path, (1_700_000_000 + lo, 1_700_000_000 + lo))


def test_scorecard_stream_survives_a_restart(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/standard_charges.parquet")
    table = table.sort_by([("hospital_id", "descending")])
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    half = table.num_rows // 2
    land_chunks(table, src, 0, half, 3)
    rows = stream_table(spark, src, CANONICAL_SCHEMA, max_files=1)
    scorecard_stream.run_scorecard_stream(spark, rows, out)
    land_chunks(table, src, half, table.num_rows, 3)
    rows = stream_table(spark, src, CANONICAL_SCHEMA, max_files=1)
    result = scorecard_stream.run_scorecard_stream(spark, rows, out)
    expected = scorecard.quality_scorecard(Tables(spark, sf001).standard_charges)
    assert same(result, expected)
    rerun = scorecard_stream.run_scorecard_stream(spark, stream_table(spark, src, CANONICAL_SCHEMA), out)
    assert same(rerun, expected)


def test_variation_stream_picks_up_late_services(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/standard_charges.parquet").sort_by("hospital_id")
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    first_hospital = table.column("hospital_id")[0].as_py()
    n_first = pc.sum(pc.equal(table.column("hospital_id"), first_hospital)).as_py()
    land_chunks(table, src, 0, n_first, 1)
    early = variation_stream.run_variation_stream(spark, stream_table(spark, src, CANONICAL_SCHEMA, max_files=1), out)
    assert early.count() == 0
    land_chunks(table, src, n_first, table.num_rows, 4)
    late = variation_stream.run_variation_stream(spark, stream_table(spark, src, CANONICAL_SCHEMA, max_files=1), out)
    expected = marts.price_variation(StarSchema(Tables(spark, sf001).standard_charges).comparison)
    assert same(late, expected)


def test_ingest_stream_ends_with_the_batch_staging(spark, sf001, tmp_path):
    listing = pq.read_table(f"{sf001}/mrf_files.parquet").sort_by("landed_at")
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    schema = Tables(spark, sf001).mrf_files.schema
    sources = raw_sources(spark, sf001)
    third = listing.num_rows // 3
    land_chunks(listing, src, 0, third, 2)
    ingest_stream.run_ingest_stream(spark, stream_table(spark, src, schema, max_files=1), sources, out)
    land_chunks(listing, src, third, listing.num_rows, 5)
    staged = ingest_stream.run_ingest_stream(spark, stream_table(spark, src, schema, max_files=3), sources, out)
    assert same(staged, staged_rows(sources))


def test_a_table_streams_alike_as_one_file_and_as_a_folder(spark, tiny, tmp_path):
    Tables(spark, tiny).standard_charges.repartition(5).write.parquet(str(tmp_path / "standard_charges.parquet"))
    for job in (scorecard_stream.scorecard_stream, variation_stream.price_variation_stream):
        assert same(job(spark, str(tmp_path)), job(spark, tiny))

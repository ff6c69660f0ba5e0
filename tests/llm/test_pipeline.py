"""The stages of the corpus pipeline, on odd documents made up for the test."""

import pytest

import corpus_pipeline

LONG = " ".join(f"word{k}" for k in range(200))
ROWS = [
    (1, "same"), (1, "same"), (2, "same"), (3, "other"), (3, "unlike"), (None, None), (4, ""), (5, LONG), (6, LONG + " more"), (6, "kept though its id repeats"),
    (7, "x" * 100_000),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept boolean, slot long, id long"


@pytest.fixture
def stage(spark, tmp_path):
    labels = spark.createDataFrame([(3, 1), (5, 0)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    def run(number, rows):
        docs = spark.createDataFrame([(*row, None, f"s{n % 3}", 1, None, 5, 5) for n, row in enumerate(rows)], SCHEMA)
        docs.write.mode("overwrite").parquet(f"{tmp_path}/docs-{number}-{len(rows)}")
        return corpus_pipeline.STAGES[number][1](spark, spark.read.parquet(f"{tmp_path}/docs-{number}-{len(rows)}"), str(tmp_path))

    return run


def texts(table):
    return sorted((row.doc_id or -1, row.text or "") for row in table.collect())


def test_exact_copies_leave_each_text_once(stage):
    left = texts(stage(1, ROWS))
    assert [text for _, text in left] and len(left) == len({text for _, text in left}) == len({text or "" for _, text in ROWS})
    assert (3, "other") in left and (3, "unlike") in left and (2, "same") in left


def test_near_copies_leave_other_texts_of_their_id(stage):
    rows = [row for n, row in enumerate(ROWS) if n not in (0, 1)]
    left = texts(stage(2, rows))
    assert len(left) == len(rows) - 1 and (6, "kept though its id repeats") in left


def test_mix_and_encoding_keep_every_row(stage):
    assert texts(stage(3, ROWS)) == sorted((k or -1, text or "") for k, text in ROWS)
    encoded = stage(4, ROWS).collect()
    assert sorted(row.position for row in encoded) == list(range(len(ROWS))) and sum(row.n_tokens == 0 for row in encoded) == 2


def test_empty_tables_pass_every_stage(stage):
    for number in range(4):
        left = stage(number, [])
        assert left.collect() == [] and left.columns == [part.split()[0] for part in SCHEMA.split(", ")]
    assert stage(4, []).collect() == []


def test_toxicity_keeps_rows_as_they_are(stage):
    left = texts(stage(0, ROWS))
    assert set(left) <= {(k or -1, text or "") for k, text in ROWS}

"""End-to-end pipeline tests on a synthetic corpus, covering edge cases and failure recovery."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from pointscope.sources.store import Store, Table
from tests.llm.corpora import make_documents, edge_case_rows, generate_text
from tests.llm.test_packing import count_expected_segments, count_packed_segments

CLEAN_DOCS = [(i, generate_text(i, 120), f"source {i % 4}") for i in range(200)]
# The abusive text is synthetic test data.
TOXIC_DOCS = [
    (1000 + i, f"{generate_text(1000 + i, 50)} worthless idiot", "source 0")
    for i in range(30)
]
DUPLICATE_DOCS = [
    (2000 + i, text + " more" * (i % 2), "source 1") for i, text, _ in CLEAN_DOCS[:20]
]
CONTAMINATED_DOCS = [
    (3000 + i, f"{generate_text(3000 + i, 90)} {generate_text(-7000, 15)}", None)
    for i in range(5)
]


def _write_tables(spark, folder, rows):
    labels = [(row[0], int(row in TOXIC_DOCS)) for row in CLEAN_DOCS + TOXIC_DOCS]
    tables = {
        "documents": make_documents(spark, rows),
        "labels": spark.createDataFrame(labels, "doc_id BIGINT, toxic INT"),
        "benchmark": spark.createDataFrame(
            [(1, generate_text(-7000, 40))], "item_id BIGINT, text STRING"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = (
        CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + edge_case_rows()
    )
    return _write_tables(spark, tmp_path_factory.mktemp("corpus"), rows)


@pytest.fixture(scope="module")
def packed(spark, vocabulary_dir, folder):
    return sorted(corpus_pipeline.run(spark, folder, f"{folder}/out").collect())


def test_each_stage_removes_only_expected_documents(spark, tokenizer, folder, packed):
    def read_stage_counts(stage):
        output = spark.read.parquet(
            Store(spark, f"{folder}/out").location(Table(stage))
        )
        assert output.columns == make_documents(spark, []).columns
        output = output.collect()
        assert {value for row in output for value in row[3:]} == {"extra"}
        return count_docs(output)

    def count_docs(rows):
        return Counter(row[:2] for row in rows)

    assert read_stage_counts("toxicity") == count_docs(
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + edge_case_rows()
    )
    assert read_stage_counts("near_duplicates") == count_docs(
        {*CLEAN_DOCS, *CONTAMINATED_DOCS, *edge_case_rows()}
    )
    assert read_stage_counts("decontamination") == count_docs(
        {*CLEAN_DOCS, *edge_case_rows()}
    )
    mixed = read_stage_counts("mixing")
    assert set(mixed.values()) == {1, 2} and set(mixed) <= set(
        read_stage_counts("decontamination")
    )
    assert count_packed_segments(packed, tokenizer, 2048) == count_expected_segments(
        mixed.elements(), tokenizer, 2048
    )


def test_resumes_after_failure_in_each_stage(
    spark, folder, packed, tmp_path, monkeypatch
):
    attempts = Counter()

    def fail_first_attempt(name, stage):
        def run_stage(*args):
            attempts[name] += 1
            df = stage(*args)
            is_leading_row = F.monotonically_increasing_id() % (1 << 33) < 3
            return (
                df.filter(F.assert_true(is_leading_row).isNull())
                if attempts[name] == 1
                else df
            )

        return name, run_stage

    stages = [fail_first_attempt(*stage) for stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    for name, _ in stages:
        with pytest.raises(PySparkException, match="USER_RAISED_EXCEPTION"):
            corpus_pipeline.run(spark, folder, tmp_path)
        assert not Store(spark, tmp_path).has_commit(name)
    for _ in range(2):
        assert sorted(corpus_pipeline.run(spark, folder, tmp_path).collect()) == packed
    assert attempts == {name: 2 for name, _ in stages}


@pytest.mark.parametrize(
    "runs", [[], [" ", "\n", " \t\r\n"]], ids=["no rows", "long white space"]
)
def test_texts_round_trip_unchanged(spark, tokenizer, tmp_path, runs):
    texts = {i: f"w{i}{run * (2_000_000 // len(run))}end" for i, run in enumerate(runs)}
    input_dir = _write_tables(spark, tmp_path, list(texts.items()))
    sequences = corpus_pipeline.run(spark, input_dir).collect()
    tokens_by_doc = {}
    for doc_id, _, segment in sorted(count_packed_segments(sequences, tokenizer, 2048)):
        tokens_by_doc.setdefault(doc_id, []).extend(segment)
    assert {
        doc_id: tokenizer.encoding.decode(ids[:-1])
        for doc_id, ids in tokens_by_doc.items()
    } == texts


def test_missing_vocabulary_raises_before_any_stage_runs(spark, tmp_path, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        corpus_pipeline.run(spark, str(tmp_path), tmp_path)
    assert not list(tmp_path.iterdir())

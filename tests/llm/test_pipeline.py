"""End-to-end pipeline tests on a synthetic corpus with one case per stage. The password is fake."""

from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import make_documents, prose
from tillwise.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_benchmark(spark, folder, text: str) -> None:
    spark.createDataFrame([(0, text)], "item_id long, text string").write.parquet(
        str(folder / "benchmark.parquet")
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(16)
    benchmark_text = prose(rng, 30)
    clean_rows = [
        (doc_id, prose(rng, 120, lang), lang)
        for doc_id, lang in enumerate(["en", "de"] * 20)
    ]
    edge_cases = [
        (50, None, "en"),
        (51, "1234 5678", None),
        (52, clean_rows[0][1].upper(), "en"),
        clean_rows[1],
        (53, f"{prose(rng, 90)} {benchmark_text}", "en"),
        (54, f"{prose(rng, 20_000)} password: hunter22", None),
    ]
    write_benchmark(spark, tmp_path, benchmark_text)
    docs = spark.createDataFrame(
        [(*row, None, None) for row in clean_rows + edge_cases], DOCUMENTS_SCHEMA
    ).selectExpr("*", "0 AS score")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())

    extra_ids_by_stage = [[1, 52, 53, 54], [53, 54], [54], [54]]
    for rows, extra_ids in zip(results, extra_ids_by_stage):
        assert sorted(row.doc_id for row in rows) == sorted([*range(40), *extra_ids])
        assert list(rows[0].asDict()) == ["doc_id", "text", "lang", "source", "n_chars"]
    redacted_doc = max(results[3])
    assert redacted_doc.text.endswith(
        "password: [SECRET]"
    ) and redacted_doc.n_chars == len(redacted_doc.text)
    assert {row.doc_id for row in results[4] if row.batch_id is not None} == {
        *range(40),
        54,
    }


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    write_benchmark(spark, tmp_path, prose(Random(0), 30))
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_interrupted_run_resumes_after_its_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    calls = []

    def make_drop_stage(doc_id: int):
        def stage(spark, docs, sf_dir):
            calls.append(doc_id)
            return materialize(docs).filter(f"doc_id != {doc_id}")

        return stage

    def failing_stage(spark, docs, sf_dir):
        raise InterruptedError

    def run_pipeline(*stages, resume: bool = False) -> list[int]:
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(zip(["first", "second"], stages))
        )
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(
                spark, tmp_path, tmp_path / "out", resume
            ).collect()
        )

    make_documents(spark, list("abcd")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert run_pipeline(make_drop_stage(0), make_drop_stage(1)) == [2, 3]
    with pytest.raises(InterruptedError):
        run_pipeline(make_drop_stage(2), failing_stage)
    assert run_pipeline(make_drop_stage(2), make_drop_stage(3), resume=True) == [0, 1]
    assert calls == [0, 1, 2, 3]

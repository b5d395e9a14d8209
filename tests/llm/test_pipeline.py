"""Tests that each pipeline stage's changes propagate to the packed output. Texts are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import concat, lit, raise_error

import corpus_pipeline
from flightmart.llm import jobs
from flightmart.sources.scratch import materialize
from tests.llm.corpus import make_df, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = " ".join(f"q{i}" for i in range(20))


def write_tables(spark, data_dir, texts, toxic_ids, items):
    rows = [
        (i, text, None, "web", None if text is None else len(text)) for i, text in texts
    ]
    labels = [(i, int(i in toxic_ids)) for i, _ in texts if i < 100]
    make_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    rng = Random(0)
    toxic_ids = {*range(0, 100, 4), 100}
    texts = {
        i: generate_text(rng, 60) + " idiot" * 3 * (i in toxic_ids) for i in range(100)
    }
    texts |= {
        100: f"{generate_text(rng, 60)} 1d10t i d i o t idiooot",
        101: texts[1].replace(" a", "\nA"),
        102: f"{generate_text(rng, 5000)} {QUESTION.replace('q9', 'other')}",
        103: f"{generate_text(rng, 20)} kim@example.test",
        104: None,
        105: "",
    }
    write_tables(
        spark, tmp_path, [*texts.items(), (2, texts[2])], toxic_ids, [(1, QUESTION)]
    )

    docs = jobs.read_table(spark, tmp_path, "documents")
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_df.dtypes
        removed_df = input_df.select("doc_id").exceptAll(docs.select("doc_id"))
        removed_ids.append({row.doc_id for row in removed_df.collect()})
    assert removed_ids == [toxic_ids, {2, 101, 105}, {102}, set()]
    texts[103] = texts[103].replace("kim@example.test", "[EMAIL]")
    output_rows = docs.collect()
    assert all(
        (r.text, r.n_chars) == (t := texts[r.doc_id], t and len(t)) for r in output_rows
    )

    _, pack = corpus_pipeline.STAGES[-1]
    packed_rows = pack(spark, docs, str(tmp_path)).filter("start = 0").collect()
    assert sorted(row.doc_id for row in packed_rows) == sorted(
        row.doc_id for row in output_rows
    )


def test_handles_empty_input_and_cleans_up_intermediate_tables(
    spark, tmp_path, n_scratch_tables
):
    write_tables(spark, tmp_path, [], set(), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    assert n_scratch_tables() == 1 and (tmp_path / "documents.parquet").exists()


def test_resumes_after_failure_and_restarts_when_inputs_change(
    spark, tmp_path, target, monkeypatch, n_scratch_tables
):
    started_stages, failing_stages = [], {"b"}

    def make_stage(letter):
        def stage(spark, docs, sf_dir):
            started_stages.append(letter)
            suffix = raise_error("stopped") if letter in failing_stages else lit(letter)
            return materialize(docs).withColumn("text", concat("text", suffix))

        return stage

    def run_pipeline():
        started_stages.clear()
        result_df = corpus_pipeline.run_or_resume(spark, str(tmp_path), target)
        return [row.text for row in result_df.collect()]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, make_stage(name)) for name in "abc"]
    )
    write_tables(spark, tmp_path, [(1, "text ")], set(), [])
    with pytest.raises(Exception, match="stopped"):
        run_pipeline()
    failing_stages.clear()
    assert (run_pipeline(), started_stages) == (["text abc"], ["b", "c"])
    assert (run_pipeline(), started_stages) == (["text abc"], [])

    benchmark_df = make_df(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.mode("append").parquet(f"{tmp_path}/benchmark.parquet")
    assert (run_pipeline(), started_stages) == (["text abc"], ["a", "b", "c"])
    assert n_scratch_tables() == 0

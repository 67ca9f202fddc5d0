from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import make_documents_df, random_text

# Synthetic benchmark item for the decontamination stage.
_BENCHMARK_ITEM = random_text("question", 25, 25)


def write_benchmark(spark, data_dir) -> str:
    make_documents_df(spark, [(1, _BENCHMARK_ITEM)], ("item_id", "text")).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, odd_documents, tmp_path):
    data_dir = write_benchmark(spark, tmp_path)
    single_line = random_text("line", 200, 200)
    footer = random_text("footer", 360)
    input_texts = {
        100: random_text("clean", 120),
        101: random_text("junk", 120).replace(" ", "$$$ "),
        102: f"{random_text('first', 120)}\n{footer}",
        103: f"{random_text('second', 120)}\n{footer}",
        104: single_line,
        105: f"{single_line} more",
        106: f"{random_text('leak', 120)} {_BENCHMARK_ITEM}",
        107: random_text("clean", 120),
    }
    df = odd_documents.unionByName(
        make_documents_df(spark, input_texts.items()), allowMissingColumns=True
    )
    df = df.withColumn("n_chars", F.length("text").cast("long"))
    schema, stage_outputs = df.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, df, data_dir).write.parquet(f"{data_dir}/{name}")
        df = spark.read.parquet(f"{data_dir}/{name}")
        assert df.dtypes == schema and df.where("n_chars <> length(text)").isEmpty()
        stage_outputs.append(
            {row.doc_id: row.text for row in df.collect() if row.doc_id in input_texts}
        )
    assert [sorted(set(input_texts) - set(output)) for output in stage_outputs] == [
        [101],
        [101, 107],
        [101, 105, 107],
        [101, 105, 106, 107],
    ]
    output_texts = stage_outputs[-1]
    assert (output_texts[100], output_texts[102]) == (
        input_texts[100],
        input_texts[102],
    )
    assert (
        output_texts[103].startswith(random_text("second", 120))
        and len(output_texts[103]) < len(input_texts[103]) / 2
    )

    encoded_rows = corpus_pipeline.STAGES[-1][1](spark, df, data_dir).collect()
    assert len(encoded_rows) == df.count()
    digests = {
        row.doc_id: row.decoded_sha256
        for row in encoded_rows
        if row.doc_id in input_texts
    }
    assert digests == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in output_texts.items()
    }


def test_pipeline_handles_empty_corpus(spark, no_documents, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    corpus_pipeline.main([write_benchmark(spark, tmp_path), f"{tmp_path}/encoded"])
    assert spark.read.parquet(f"{tmp_path}/encoded").isEmpty()

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import length, lit

import corpus_pipeline
from creaseline.llm.frames import staged
from tests.llm.corpus import (
    SYLLABLES,
    collect_and_check_rows,
    create_documents_df,
    make_edge_case_rows,
    prose,
    words,
)


def write_benchmark(directory, text):
    pq.write_table(
        pa.table({"item_id": [1], "text": [text]}), directory / "benchmark.parquet"
    )


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = " ".join(words(rng, 25))
    write_benchmark(tmp_path, benchmark_text)
    clean_rows = [
        (i, prose(rng, 100, language), language, "web")
        for i, language in enumerate([*SYLLABLES] * 30)
    ]
    unique_lines = prose(rng, 40)
    injected_texts = {
        100: "Совсем другой язык и другое письмо",
        101: clean_rows[0][1],
        102: clean_rows[3][1].split("\n")[0] + "\n" + unique_lines,
        103: clean_rows[6][1].replace("\n", " ") + " more",
        104: f"{prose(rng, 60)} {benchmark_text}",
    }
    rows = [*clean_rows, *injected_texts.items(), *make_edge_case_rows(200)]
    docs = create_documents_df(spark, rows, clashing=True).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs = docs.withColumns(
        dict.fromkeys(["score", "rejected", "n_removed", "contaminated"], lit("mine"))
    )
    expected_dtypes = docs.dtypes
    expected_ids = [row[0] for row in rows]

    removed_by_stage = {
        "language_id": [100, 200, 201, 202, None],
        "line_dedup": [101],
        "near_dedup": [103, 204],
        "decontamination": [104],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, str(tmp_path)))
        for doc_id in removed_by_stage[name]:
            expected_ids.remove(doc_id)
        actual = collect_and_check_rows(docs)
        assert docs.dtypes == expected_dtypes and sorted(
            map(str, expected_ids)
        ) == sorted(str(row["doc_id"]) for row in actual), name
    assert [
        (row["text"], row["n_chars"]) for row in actual if row["doc_id"] == 102
    ] == [(unique_lines, len(unique_lines))]
    assert {
        piece.doc_id
        for piece in corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    } == set(expected_ids)


def test_handles_empty_corpus(spark, tmp_path):
    write_benchmark(tmp_path, "no document holds these nine words of the benchmark")
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

import pytest

import corpus_pipeline
from footfall.llm.documents import read_documents, stored
from tests.llm.corpus import (
    with_clashing_columns,
    documents,
    edge_case_documents,
    generate_text,
    replace_word,
)
from tests.llm.test_packing import assert_windows_fully_packed, encode_document


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    # Inject synthetic test cases into the sample.
    clean = generate_text("clean", 2000)
    passage = generate_text("passage", 60)
    synthetic = {
        -6: clean,
        -5: clean,
        -4: replace_word(clean, 9, "changed"),
        -3: f"{generate_text(1, 90)} {passage}",
        -2: f"{passage}\n{generate_text(2, 90)}",
        -1: "buy now " * 40,
    }
    sample_df = read_documents(spark, sample_dir)
    rows = [
        (doc_id, text, "en", "planted", len(text)) for doc_id, text in synthetic.items()
    ]
    docs = sample_df.union(spark.createDataFrame(rows, sample_df.schema))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sample_dir))
        rows = docs.collect()
        stage_outputs.append({row.doc_id: row.text for row in rows})
        assert docs.dtypes == sample_df.dtypes and len(stage_outputs[-1]) == len(rows)
        assert all(row.n_chars == len(row.text) for row in rows)

    filtered, doc_deduped, passage_deduped, mixed = stage_outputs
    assert synthetic.keys() - filtered.keys() == {-1}
    assert synthetic.keys() - doc_deduped.keys() == {-1, -4, -5}
    assert [passage_deduped[-6], passage_deduped[-3], passage_deduped[-2]] == [
        clean,
        synthetic[-3],
        f"\n{generate_text(2, 90)}",
    ]
    assert mixed.items() < passage_deduped.items() and len(mixed) > 0.3 * len(
        passage_deduped
    )

    segments = corpus_pipeline.pack(spark, docs, sample_dir).collect()
    assert_windows_fully_packed(segments, 2048)
    assert sum(segment.length for segment in segments) == sum(
        len(encode_document(t)) for t in mixed.values()
    )


@pytest.mark.parametrize(
    "rows, packed", [(edge_case_documents(), {-5, 6, 7, 9, None, 2**62}), ([], set())]
)
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, rows, packed):
    with_clashing_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert {
        segment.doc_id
        for segment in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == packed

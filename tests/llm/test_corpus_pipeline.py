"""Test the five pipeline stages on a corpus with injected defects. The toxic text is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from ledgerloom.scratch import materialize
from tests.comparison import rows
from tests.llm.corpus import documents, generate_text

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def test_each_stage_removes_only_its_target_defect(spark, tmp_path):
    clean = {n: generate_text(n, 150) for n in range(99)} | {
        99: generate_text(99, 150_000)
    }
    toxic = {n: f"{generate_text(n, 150)} stupid idiot scum" for n in range(100, 120)}
    unknown_language = {200: None, 201: "", 202: "12 34 56", 203: "γειά σου κόσμε"}
    duplicates = {300: clean[1], 301: f"{clean[2]} and more"}
    with_duplicate_span = {400: f"{generate_text(400, 150)} [{clean[3][:500]}]"}
    texts = clean | toxic | unknown_language | duplicates | with_duplicate_span
    labels = [{"doc_id": n, "toxic": int(n in toxic)} for n in range(0, 120, 2)]
    pq.write_table(
        pa.Table.from_pylist(labels, LABEL_SCHEMA), tmp_path / "labels.parquet"
    )

    input_rows = [
        (n, text, None if n in unknown_language else "xx") for n, text in texts.items()
    ]
    docs_df = input_df = documents(spark, input_rows + input_rows[:1]).selectExpr(
        "*", "bigint(length(text)) n_chars"
    )
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        ids_before = set(rows(docs_df, "doc_id"))
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        dropped_by_stage[name] = {
            doc_id for (doc_id,) in ids_before - set(rows(docs_df, "doc_id"))
        }
    assert list(dropped_by_stage.values()) == [
        set(toxic),
        set(unknown_language),
        set(duplicates),
        set(),
    ]

    expected = clean | {400: f"{generate_text(400, 150)} []"}
    assert rows(docs_df, "doc_id", "text", "n_chars") == [
        (n, t, len(t)) for n, t in expected.items()
    ]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    pieces = rows(packed_df.filter("length(ids) = 4 * length"), "doc_id", "piece")
    assert [doc_id for doc_id, piece in pieces if piece == 0] == list(expected)
    assert {doc_id for doc_id, piece in pieces if piece} == {99} and len(
        pieces
    ) == packed_df.count()


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(LABEL_SCHEMA.empty_table(), tmp_path / "labels.parquet")
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []

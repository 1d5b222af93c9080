import corpus_pipeline
from aislewise.llm.tables import CORPUS_SCHEMAS
from aislewise.operators.frames import literal_frame
from aislewise.workspace import materialize
from tests.llm.corpus import collect_sorted_by_id, generate_prose, with_clashing_columns


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = [generate_prose(seed, 100) for seed in range(40)]
    benchmark_text = generate_prose(100, 20)
    edge_cases = {
        40: None,
        41: "",
        42: generate_prose(42, 100, "жзиклмн"),
        43: clean_texts[0],
        44: f"{clean_texts[1]}!\n{generate_prose(44, 100)}",
        45: f"{clean_texts[2]} and more words",
        46: f"{generate_prose(46, 100)} {benchmark_text}",
        47: generate_prose(47, 50_000),
        48: generate_prose(48, 100),
        None: generate_prose(49, 100),
    }
    rows = [
        (doc_id, text, "xx", f"s{doc_id % 2}", len(text))
        for doc_id, text in enumerate(clean_texts)
    ]
    rows += [
        (doc_id, text, None, None, None)
        for doc_id, text in [*edge_cases.items(), (48, edge_cases[48])]
    ]
    documents_df = literal_frame(spark, rows, CORPUS_SCHEMAS["documents"])
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = literal_frame(
        spark, [(0, benchmark_text)], CORPUS_SCHEMAS["benchmark"]
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        documents_df = materialize(
            stage(spark, with_clashing_columns(documents_df), str(tmp_path))
        )
        stage_outputs.append(documents_df)

    *filtered_dfs, mixed_df = stage_outputs
    assert all(df.columns == corpus_pipeline.DOCUMENT_COLUMNS for df in filtered_dfs)
    assert [collect_sorted_by_id(df, "doc_id") for df in filtered_dfs] == [
        [*range(40), 43, 44, 45, 46, 47, 48, 48, None],
        [*range(40), 44, 45, 46, 47, 48, 48, None],
        [*range(40), 44, 46, 47, 48, None],
        [*range(40), 44, 47, 48, None],
    ]
    assert collect_sorted_by_id(filtered_dfs[-1], "text", "lang", "n_chars")[:41] == [
        (text, "xx", len(text)) for text in (*clean_texts, generate_prose(44, 100))
    ]
    assert (
        set()
        < set(collect_sorted_by_id(mixed_df, "doc_id"))
        < set(collect_sorted_by_id(filtered_dfs[-1], "doc_id"))
    )
    assert collect_sorted_by_id(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id"
    ) == collect_sorted_by_id(mixed_df, "doc_id")

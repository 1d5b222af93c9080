from aislewise.llm.__main__ import main


def test_cli_writes_parquet_output(spark, small_tables, tmp_path):
    main(["quality_rules", "--data", small_tables, "--output", f"{tmp_path}/result"])

    assert spark.read.parquet(f"{tmp_path}/result").count() == 200

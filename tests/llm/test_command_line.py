from tests.llm.builders import make_documents_df
from viewtally.llm.__main__ import main


def test_runs_named_query_and_writes_output(spark, tmp_path):
    # The email address is synthetic test data.
    make_documents_df(spark, [(1, "write to jo@example.org")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["pii_detection", "--data", str(tmp_path), "--output", f"{tmp_path}/found"])
    assert spark.read.parquet(f"{tmp_path}/found").first().spans == "email:9:23"

import pytest

from mendline.llm.__main__ import main
from tests.llm.corpora import documents, sorted_rows


def test_job_writes_output(spark, tmp_path):
    documents(spark, [(1, "same"), (2, "same")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(
        [
            "exact-duplicates",
            "--tables",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert sorted_rows(output_df.select("doc_id", "kept").collect()) == [
        (1, True),
        (2, False),
    ]


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert "near-duplicates" in capsys.readouterr().out

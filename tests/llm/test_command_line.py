from postloom.llm.__main__ import QUERIES, main


def test_runs_query_by_name(spark, tiny, tmp_path):
    main(["page_texts", "--tables", tiny.folder, "--output", str(tmp_path / "texts")])
    assert spark.read.parquet(str(tmp_path / "texts")).count() == len(
        tiny.table("pages")
    )


def test_every_query_has_docstring():
    assert len(QUERIES) == 10 and all(query.__doc__ for query in QUERIES.values())

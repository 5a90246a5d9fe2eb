import corpus_pipeline
from postloom.llm.segmentation import decode
from tests.llm.support import collect_sorted, make_text
from tests.support import make_df, collect_dicts

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# The credential and the question are synthetic test data.
QUESTION = make_text(20, seed=1)
TEXT_WITH_SECRET = (
    f"{make_text(80, seed=2)} password: Zq81kLm0Xw {make_text(5, seed=3)}"
)
TEXTS = [
    make_text(900, seed=4),
    None,
    "too short",
    make_text(900, seed=4) + " more",
    f"{make_text(80, seed=5)} {QUESTION}",
    TEXT_WITH_SECRET,
]


def write_tables(folder, texts) -> str:
    rows = [
        (doc_id, text, None, "web", text and len(text))
        for doc_id, text in enumerate(texts)
    ]
    make_df(rows + rows[-1:], DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    make_df([(0, QUESTION)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return folder.path


def test_each_stage_processes_previous_stage_output(spark, folder, piece_model):
    data_dir = write_tables(folder, TEXTS)
    docs = original = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids_by_stage = [[0, 3, 4, 5, 5], [0, 4, 5], [0, 5], [0, 5]]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.schema == original.schema
        assert [row["doc_id"] for row in collect_sorted(docs)] == expected_ids
    assert all(row["n_chars"] == len(row["text"]) for row in collect_dicts(docs))

    tokens = corpus_pipeline.run(spark, data_dir)
    rows = collect_sorted(tokens.withColumn("text", decode(tokens["ids"], piece_model)))
    masked = TEXT_WITH_SECRET.replace("Zq81kLm0Xw", "<SECRET>")
    assert [(row["text"], row["round_trip"]) for row in rows] == [
        (TEXTS[0], True),
        (masked, True),
    ]


def test_empty_corpus_produces_no_tokens(spark, folder):
    assert corpus_pipeline.run(spark, write_tables(folder, [])).isEmpty()

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from postloom.llm.piece_lattice import SCORE_UNIT, PieceModel
from postloom.llm.queries import PIECE_MODEL_FILE, piece_segmentations
from postloom.llm.segmentation import decode, encode, nth_best
from tests.llm.support import make_documents, collect_sorted, make_text
from tests.support import apply

EDGE_CASE_TEXTS = [
    "a",
    " ",
    "  two  spaces ",
    "tab\tand\r\nlines\n",
    "▁ <s> <0x41>",
    "𒀀 ﬁ 梦\x00é😀",
]


def reference_n_best_scores(text: str, model: PieceModel, n: int) -> list[int]:
    """Return the top n segmentation scores using an n-best Viterbi search over the full text."""
    fallback_ids = set(model.byte_ids)
    piece_to_id = {
        surface: i for i, surface in enumerate(model.surfaces) if i not in fallback_ids
    }
    text, best_scores = model.prefix + text, [[0]]
    for end in range(1, len(text) + 1):
        pieces = {
            start: text[start:end].encode() for start in range(max(0, end - 20), end)
        }
        edges = {
            start: [piece_to_id[piece]]
            for start, piece in pieces.items()
            if piece in piece_to_id
        }
        edges.setdefault(end - 1, [model.byte_ids[byte] for byte in pieces[end - 1]])
        weights = {start: model.scores[edge].sum() for start, edge in edges.items()}
        candidates = (
            score + weight
            for start, weight in weights.items()
            for score in best_scores[start]
        )
        best_scores.append(sorted(candidates, reverse=True)[:n])
    return best_scores[-1]


def assert_n_best(texts: list[str], model: PieceModel, n: int) -> None:
    paths = F.array_compact(F.array(*(nth_best(rank) for rank in range(1, n + 2))))
    rows = collect_sorted(
        encode(make_documents(texts), model, n).withColumn("paths", paths)
    )
    for text, row in zip(texts, rows, strict=True):
        expected = reference_n_best_scores(text, model, n)
        scores = [
            row["score"],
            *(alternative["score"] for alternative in row["alternatives"]),
        ]
        assert scores == pytest.approx(
            [score * SCORE_UNIT for score in expected], abs=1e-7
        )
        assert [model.scores[path].sum() for path in row["paths"]] == expected
        assert len(set(map(tuple, row["paths"]))) == len(expected)
        for path in row["paths"]:
            assert (
                b"".join(model.surfaces[i] for i in path).decode()
                == model.prefix + text
            )


@pytest.mark.parametrize("n", [1, 4, 12])
def test_n_best_matches_reference(piece_model, n):
    texts = [
        *EDGE_CASE_TEXTS,
        "The internationalisation of tokens.",
        "a" * 300,
        make_text(300, seed=1),
    ]
    assert_n_best(texts, piece_model, n)


def test_n_best_handles_ties_and_pieces_spanning_words():
    pieces = [b"a", b"b", b" ", b"ab", b"ba", b"a b", b"aba", b"bb", b"bc"]
    surfaces = [*(bytes([byte]) for byte in range(256)), *pieces]
    scores = {
        256 + n: -len(piece) - 0.5 * (piece == b"bb") for n, piece in enumerate(pieces)
    }
    rng = random.Random(2)
    texts = ["".join(rng.choices("aabb c", k=rng.randrange(1, 40))) for _ in range(100)]
    assert_n_best(texts, PieceModel(surfaces, scores, range(256), prefix=""), 6)


def test_encoding_is_independent_of_partitioning(piece_model):
    texts = [make_text(100, seed) for seed in range(20)]
    expected = collect_sorted(encode(make_documents(texts).coalesce(1), piece_model))
    assert expected == collect_sorted(
        encode(make_documents(texts).repartition(7), piece_model)
    )


def test_encode_decode_round_trip(piece_model):
    texts = [None, "", *EDGE_CASE_TEXTS, "ab" * 20_000]
    encoded_df = encode(make_documents(texts), piece_model)
    rows = collect_sorted(
        encoded_df.withColumn("back", decode(F.col("ids"), piece_model))
    )
    assert [row["back"] for row in rows] == [text or "" for text in texts]
    assert all(
        (row["ids"], row["score"], row["alternatives"]) == ([], 0, [])
        for row in rows[:2]
    )


def test_token_ids_are_compatible_with_sentencepiece(piece_model):
    path = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    text = " Grüße,\n𒀀  world!"
    (row,) = collect_sorted(encode(make_documents([text]), piece_model))
    assert processor.decode(row["ids"]) == text
    invalid_byte_id = processor.piece_to_id("<0xFF>")
    id_lists = [
        processor.encode(text, add_bos=True),
        None,
        [-1, None, 99_999],
        [invalid_byte_id],
    ]
    decoded = apply(lambda ids: decode(ids, piece_model), id_lists, "array<int>")
    assert decoded == [text, None, "", "\ufffd"]


def test_all_sample_documents_round_trip(spark, supplied):
    rows = collect_sorted(piece_segmentations(spark, supplied.folder))
    assert [row["round_trip"] for row in rows] == [True] * len(
        supplied.table("documents")
    )

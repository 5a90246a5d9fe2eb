import pytest

from postloom.llm.piece_lattice import PieceModel
from postloom.llm.queries import load_piece_model


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return load_piece_model()

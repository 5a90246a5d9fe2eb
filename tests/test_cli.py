import json

import pytest
from postloom.queries.catalog import QUERIES


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())

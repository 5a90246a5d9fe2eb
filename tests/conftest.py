import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from postloom.operators.cleaning import TextCleaner
from postloom.queries.catalog import QUERIES
from postloom.queries.sql import build_statement
from postloom.session import build_session
from postloom.sources.dataset import Dataset
from postloom.sources.files import Location
from tests.awkward_data import write_edge_case_tables
from tests.support import collect_dicts, run_sql


class CachedDataset(Dataset):
    """A dataset whose query results are cached and shared across tests."""

    @cache
    def result(self, query: str) -> pa.Table:
        return QUERIES[query](self.spark, self.folder).toArrow()

    def query(self, name: str) -> list[dict]:
        return collect_dicts(self.result(name))

    @cache
    def sql(self, name: str) -> list[dict]:
        return collect_dicts(run_sql(build_statement(name), self.folder))

    @cache
    def table(self, name: str) -> list[dict]:
        return collect_dicts(pq.read_table(f"{self.folder}/{name}.parquet"))

    @cache
    def cleaner(self) -> TextCleaner:
        return TextCleaner(self)

    @cache
    def terms(self) -> dict[str | None, list[str]]:
        """Map each distinct text in the posts, labelled texts and user posts to its terms."""
        tables = (self.posts, self.labelled_texts, self.user_posts)
        posts, labelled, user_posts = (df.select("descriptions") for df in tables)
        cleaned = self.cleaner().clean(
            posts.union(labelled).union(user_posts).distinct()
        )
        return dict(cleaned.select("descriptions", "terms").collect())


@pytest.fixture(scope="session", autouse=True)
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so the tests use an unusual one.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture(scope="session")
def sample_folders() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(spark, sample_folders) -> CachedDataset:
    return CachedDataset(spark, sample_folders / "sf0.001")


@pytest.fixture(scope="session")
def supplied(spark, sample_folders) -> CachedDataset:
    return CachedDataset(spark, sample_folders / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> CachedDataset:
    path = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(path)
    return CachedDataset(spark, path)


@pytest.fixture(params=["supplied", "awkward"])
def data(request) -> CachedDataset:
    return request.getfixturevalue(request.param)

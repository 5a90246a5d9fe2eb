"""Check post ingestion recovery by injecting its two worst-case crashes on a copy of a store."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame

from postloom.plans.ingest_posts import LoadReport, PostStore, PostTable, load_new_posts
from postloom.sources.files import Location
from postloom.sources.tables import Table


class SimulatedCrash(Exception):
    """Raised to simulate a crash during a load."""


class _CrashDuringWrite(PostTable):
    def write_files(self, df: DataFrame, batch: Location, partitioned: bool) -> None:
        super().write_files(df.sample(0.5, seed=0), batch, partitioned)
        raise SimulatedCrash(f"stopped halfway through writing to {self.folder}")


class _CrashBeforeWrite(Table):
    def write_files(self, df: DataFrame, batch: Location, partitioned: bool) -> None:
        raise SimulatedCrash(f"stopped before writing to {self.folder}")


def stopping_during_posts(store: PostStore) -> PostStore:
    """Return a variant of ``store`` that crashes after a partial write of its post files."""
    return replace(store, posts=_CrashDuringWrite(store.posts.folder))


def stopping_before_marks(store: PostStore) -> PostStore:
    """Return a variant of ``store`` that crashes between writing posts and saving watermarks."""
    return replace(
        store, marks=_CrashBeforeWrite(store.marks.folder, store.marks.schema)
    )


def load_with_simulated_crashes(
    pulls: DataFrame, boards: DataFrame, folder: Location
) -> LoadReport:
    """Inject both crashes, then complete the load. Attempts share only the state in ``folder``."""
    for inject_fault in (stopping_during_posts, stopping_before_marks):
        with suppress(SimulatedCrash):
            load_new_posts(pulls, boards, inject_fault(PostStore.at(folder)))
    return load_new_posts(pulls, boards, PostStore.at(folder))

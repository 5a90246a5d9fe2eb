"""Detect credentials and distinguish live secrets from widely copied examples.

Regex detectors find *candidates*. Their values are hashed, and the distinct repositories and owners
of each hash are counted across the corpus. A value shared by many unrelated owners is assumed to
come from documentation or a template. A value used by a single owner is likely live, regardless of
repository count. Only hashes are aggregated, and documents without candidates are never shuffled.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.llm.frames import (
    Annotated,
    apply_arrow_udf,
    make_struct,
    materialize_small,
    make_unique_column_name,
    sanitize_text,
)
from postloom.operators.joins import join_skewed_lookup
from postloom.sources.scratch import materialize

SECRET_MASK = "<SECRET>"


class Detector(NamedTuple):
    """A regex, valid in both Python and RE2, whose ``value`` group captures a candidate secret."""

    kind: str
    pattern: str
    min_length: int = 1
    must_look_random: bool = False


_CREDENTIAL_NAME_PATTERN = "password|passwd|secret|token|api_?key"

BASE_DETECTORS = (
    Detector(
        "assign",
        rf"""(?i:{_CREDENTIAL_NAME_PATTERN})["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    Detector("access", r"(?P<value>AKIA[A-Z0-9]{12,})"),
    Detector("hex", r"(?P<value>[0-9a-f]{32,})"),
)
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "prefixed",
        r"\b(?P<value>(?:gh[opsu]_|glpat-|xox[abp]-|sk_live_|AIza)[\w-]{20,})",
    ),
    Detector("bearer", r"\b(?i:bearer) +(?P<value>[\w+/.=-]{20,})"),
    Detector("url", r"://[^\s/:@]+:(?P<value>[^\s/@]{6,})@"),
    Detector(
        "private_key", r"BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*(?P<value>[\w+/=\s]{40,})"
    ),
    Detector("random", r"(?P<value>[\w+/-]{24,}={0,2})", must_look_random=True),
)

_PLACEHOLDER = re.compile(
    "(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|x{6}"
)
_MIN_BITS_PER_CHARACTER = 2.0
_CHARACTER_CLASSES = "[a-z]+", "[A-Z]+", "[0-9]+"
_CANDIDATES_TYPE = """array<struct<start: int, detector: int, end: int, kind: string,
    value_start: int, value_end: int, value_hash: string, looks_live: boolean>>"""


@dataclass(frozen=True)
class OwnershipConfig:
    """Owner and repository column names, and thresholds for classifying a value as an example."""

    owner: str = "owner"
    repository: str = "repository"
    min_owners: int = 3
    min_repositories: int = 5


def scan_secrets(
    documents: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Add a ``findings`` column with each detector's leftmost non-overlapping matches.

    Findings are sorted by start offset, then detector. Each has a ``kind``; the ``start`` and
    ``end`` of the match and the ``value_start`` and ``value_end`` of the credential (zero-based
    code point offsets, end-exclusive); the SHA-256 ``value_hash``; the corpus-wide
    ``n_repositories`` and ``n_owners`` for that hash; and a ``verdict``. The verdict is ``example``
    if both counts meet their thresholds, else ``placeholder`` if the value has low entropy or
    matches a placeholder pattern, else ``live``.

    A null or empty text has no findings. Duplicate rows do not affect the counts. All null owners
    count as one, as do an owner's null repositories, so missing data never marks a value as safe.
    """
    return (
        _scan_documents(documents, ownership)
        .then(lambda findings: make_struct(findings=findings))
        .as_columns()
    )


def redact_secrets(
    documents: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    mask: str = SECRET_MASK,
) -> DataFrame:
    """Mask live credentials in ``text``, merging overlaps. All rows and columns are preserved."""
    scanned = _scan_documents(documents, ownership)
    live_findings = F.filter(scanned.name, lambda finding: finding["verdict"] == "live")
    spans = F.transform(
        live_findings, lambda f: make_struct(start=f["value_start"], end=f["value_end"])
    )
    masked = _mask_spans(sanitize_text(), F.array_sort(spans), mask)
    text = F.when(F.size(live_findings) > 0, masked).otherwise(F.col("text"))
    return scanned.rows.withColumn("text", text).drop(scanned.name)


def _scan_documents(documents: DataFrame, ownership: OwnershipConfig) -> Annotated:
    scanned = Annotated.compute(
        documents, apply_arrow_udf(_candidates, _CANDIDATES_TYPE, sanitize_text())
    )
    findings_col = scanned.name
    row_id_col = make_unique_column_name(scanned.rows, "_row")
    candidate_docs = materialize(
        scanned.rows.filter(F.size(findings_col) > 0).withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    candidates = candidate_docs.select(
        F.col(row_id_col).alias("row"),
        F.col(ownership.owner).alias("owner"),
        F.col(ownership.repository).alias("repository"),
        F.inline(findings_col),
    )
    is_example = (F.col("n_owners") >= ownership.min_owners) & (
        F.col("n_repositories") >= ownership.min_repositories
    )
    verdict = F.when(is_example, "example").when(F.col("looks_live"), "live")
    finding = F.struct(
        *("start", "detector", "end", "kind", "value_start", "value_end", "value_hash"),
        *(
            "n_repositories",
            "n_owners",
            verdict.otherwise("placeholder").alias("verdict"),
        ),
    )
    sorted_findings = F.array_sort(F.collect_list(finding))
    findings_by_row = (
        join_skewed_lookup(
            candidates, _count_owners(candidates), ["value_hash"], "n_candidates"
        )
        .groupBy(F.col("row").alias(row_id_col))
        .agg(
            F.transform(sorted_findings, lambda f: f.dropFields("detector")).alias(
                findings_col
            )
        )
    )
    empty_findings = F.array().cast(findings_by_row.schema[findings_col].dataType)
    clean_docs = scanned.rows.filter(F.size(findings_col) == 0).withColumn(
        findings_col, empty_findings
    )
    flagged_docs = (
        candidate_docs.drop(findings_col)
        .join(findings_by_row, row_id_col)
        .drop(row_id_col)
    )
    return Annotated(clean_docs.union(flagged_docs), findings_col)


def _count_owners(candidates: DataFrame) -> DataFrame:
    """Count candidates, repositories and owners per hash, in stages to avoid collecting sets."""
    by_repository = candidates.groupBy("value_hash", "owner", "repository").count()
    by_owner = by_repository.groupBy("value_hash", "owner").agg(
        F.sum("count").alias("n_candidates"), F.count("*").alias("n_repositories")
    )
    totals = (F.sum(name).alias(name) for name in ("n_candidates", "n_repositories"))
    return materialize_small(
        by_owner.groupBy("value_hash").agg(*totals, F.count("*").alias("n_owners"))
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    def mask_span(acc: Column, span: Column) -> Column:
        gap = F.substr(text, acc["end"] + 1, span["start"] - acc["end"])
        fragment = F.when(span["start"] < acc["end"], "").otherwise(
            F.concat(gap, F.lit(mask))
        )
        end = F.greatest(acc["end"], span["end"])
        return make_struct(text=F.concat(acc["text"], fragment), end=end)

    return F.aggregate(
        spans,
        make_struct(text=F.lit(""), end=F.lit(0)),
        mask_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )


def _candidates(texts: pa.Array) -> pa.Array:
    """Run all detectors, prefiltering with RE2 so only matching texts become Python strings."""
    candidates: list[list[tuple]] = [[] for _ in range(len(texts))]
    for detector_index, detector in enumerate(DETECTORS):
        has_match = pc.match_substring_regex(texts, detector.pattern)
        for row in pc.indices_nonzero(has_match).to_pylist():
            candidates[row] += _iter_detector_matches(
                texts[row].as_py(), detector_index, detector
            )
    int_type, string_type = pa.int32(), pa.string()
    candidate_type = pa.struct(
        {"start": int_type, "detector": int_type, "end": int_type, "kind": string_type}
        | {"value_start": int_type, "value_end": int_type, "value_hash": string_type}
        | {"looks_live": pa.bool_()}
    )
    return pa.array(candidates, pa.list_(candidate_type))


def _iter_detector_matches(
    text: str, detector_index: int, detector: Detector
) -> Iterator[tuple]:
    for match in re.finditer(detector.pattern, text, re.ASCII):
        value = match["value"]
        is_plausible = not detector.must_look_random or _looks_random(value)
        if is_plausible and len(value) >= detector.min_length:
            digest = hashlib.sha256(value.encode()).hexdigest()
            fields = (
                match.start(),
                detector_index,
                match.end(),
                detector.kind,
                *match.span("value"),
            )
            yield *fields, digest, _looks_live(value)


def _looks_random(value: str) -> bool:
    """Check that both letter cases and digits occur, alternating more than in names or paths."""
    n_runs = [len(re.findall(pattern, value)) for pattern in _CHARACTER_CLASSES]
    return min(n_runs) > 0 and sum(n_runs) >= 0.45 * len(value)


def _looks_live(value: str) -> bool:
    probabilities = (n / len(value) for n in Counter(value).values())
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= _MIN_BITS_PER_CHARACTER and not _PLACEHOLDER.search(value)

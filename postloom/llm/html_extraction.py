"""Extract the article from a web page using its line-block text distribution (Chen, 2010).

After markup is stripped (see ``extract_page_lines``), line lengths are summed over a sliding
window. The sum is zero over menus and the gaps between page sections, and reaches the ``surge``
threshold where prose begins. A *region* is a run of nonzero sums, and is *dense* if it reaches the
threshold. The article is the highest-weighted dense region, plus the regions that continue it in
the same container or next to it.

Extraction is a column expression that runs in one pass without a shuffle, in batch or streaming.
"""

import operator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.functions.arrays import let
from postloom.llm.frames import Annotated, apply_arrow_udf, make_struct, sanitize_text
from postloom.llm.page_lines import HEADING_TAGS, extract_page_lines

# Weight multiplier for text under the headline, so long comments do not outrank a short article.
_HEADLINE_FACTOR = 4
_LINES_TYPE = """array<struct<
    text: string, length: int, tag: string, box: string, family: array<int>, in_main: boolean>>"""
# Sidebars start with a lower-level heading instead, and comments with just an author name.
_ARTICLE_START_TAGS = "h1", "h2", "p", "blockquote", "pre", "li"


@dataclass(frozen=True)
class LineBlockConfig:
    """The sliding window size in lines, and the density threshold in characters per window.

    If a page never reaches ``surge``, its largest window sum is used as the threshold.
    """

    window: int = 3
    surge: int = 80


def extract_main_text(
    pages: DataFrame, blocks: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add the article's ``text`` and its ``n_chars``, in code points, to rows with ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in page order by an empty line. The text is empty for null or empty HTML and for pages with only
    links and boilerplate. Text without tags is one block, and a truncated page yields the text that
    is present. Rows are processed independently, so ids and duplicate rows have no effect.
    """
    lines = apply_arrow_udf(
        _strip_markup, _LINES_TYPE, sanitize_text("html"), n_blank=blocks.window
    )
    return (
        Annotated.compute(pages, lines)
        .then(
            lambda page_lines: make_struct(
                lines=page_lines,
                stretches=_find_text_regions(page_lines, blocks.window),
            )
        )
        .then(
            lambda page: _extract_article(
                page["lines"], page["stretches"], blocks.surge
            )
        )
        .then(lambda text: make_struct(text=text, n_chars=F.length(text).cast("long")))
        .as_columns()
    )


def _find_text_regions(lines: Column, window: int) -> Column:
    """Return each text region's line range ``[start, end)`` and the features used to score it."""

    def window_sum(_: Column, last: Column) -> Column:
        lengths = (F.get(lines, last - lag)["length"] for lag in range(window))
        return reduce(
            operator.add, (F.coalesce(length, F.lit(0)) for length in lengths)
        )

    def split_into_regions(sums: Column) -> Column:
        def find_boundaries(direction: int) -> Column:
            def index_if_boundary(total: Column, place: Column) -> Column:
                neighbor_sum = F.coalesce(F.get(sums, place + direction), F.lit(0))
                return F.when((total > 0) & (neighbor_sum == 0), place)

            return F.array_compact(F.transform(sums, index_if_boundary))

        def build_region(first: Column, last: Column) -> Column:
            size = last - first + 1
            return let(
                F.slice(lines, first + 1, size),
                lambda region_lines: make_struct(
                    start=first,
                    end=first
                    + F.array_max(
                        F.transform(region_lines["length"], _position_after_text)
                    ),
                    peak=F.array_max(F.slice(sums, first + 1, size)),
                    weight=_sum_line_lengths(region_lines),
                    has_headline=F.array_contains(region_lines["tag"], "h1"),
                    box=F.get(region_lines, 0)["box"],
                    family=F.get(region_lines, 0)["family"],
                    in_main=F.get(region_lines, 0)["in_main"],
                    opener=F.get(region_lines, 0)["tag"],
                    opener_length=F.get(region_lines, 0)["length"],
                    is_article=F.get(region_lines, 0)["box"].startswith("article "),
                ),
            )

        return F.zip_with(find_boundaries(-1), find_boundaries(1), build_region)

    return let(F.transform(lines, window_sum), split_into_regions)


def _sum_line_lengths(lines: Column) -> Column:
    return F.aggregate(lines["length"], F.lit(0).cast("long"), lambda acc, x: acc + x)


def _position_after_text(length: Column, place: Column) -> Column:
    return F.when(length > 0, place + 1)


def _extract_article(lines: Column, regions: Column, min_peak: int) -> Column:
    def score_region(threshold: Column, region: Column, index: Column) -> Column:
        # A headline in its own container, possibly with a byline, belongs to the next region.
        previous = F.get(regions, index - 1)
        follows_headline = F.coalesce(
            previous["has_headline"] & (previous["weight"] < 2 * min_peak), F.lit(False)
        )
        follows_headline &= ~region["has_headline"] & ~previous["is_article"]
        factor = F.when(
            region["has_headline"] | follows_headline, _HEADLINE_FACTOR
        ).otherwise(1)
        return make_struct(
            is_declared=region["is_article"] & region["has_headline"],
            surges=region["peak"] >= threshold,
            weight=region["weight"] * factor,
            earliness=-index,
            start=F.when(follows_headline, previous["start"]).otherwise(
                region["start"]
            ),
            end=region["end"],
            box=region["box"],
            family=region["family"],
            in_main=region["in_main"],
            is_article=region["is_article"],
        )

    def extract_text(best: Column) -> Column:
        container_regions = F.filter(
            regions,
            lambda region: (region["box"] == best["box"])
            & ((region["peak"] >= min_peak) | region["is_article"]),
        )
        start = F.least(F.array_min(container_regions["start"]), best["start"])
        end = F.greatest(F.array_max(container_regions["end"]), best["end"])
        return let(
            make_struct(start=start, end=end),
            lambda core: extract_with_continuations(core, best),
        )

    def extract_with_continuations(core: Column, best: Column) -> Column:
        def join_lines(continuations: Column) -> Column:
            start = F.least(F.array_min(continuations["start"]), core["start"])
            end = F.greatest(F.array_max(continuations["end"]), core["end"])
            prose_lines = F.filter(
                F.slice(lines, start + 1, end - start),
                lambda line: (line["length"] > 0)
                | line["tag"].isin("p", *sorted(HEADING_TAGS)),
            )
            skip_trim = best["is_article"] | (F.size(continuations) > 0)
            article_lines = let(
                prose_lines,
                lambda prose: F.when(skip_trim, prose).otherwise(
                    _trim_edge_divs(prose)
                ),
            )
            return F.coalesce(F.array_join(article_lines["text"], "\n\n"), F.lit(""))

        return let(
            _find_continuation_regions(regions, core, best, min_peak), join_lines
        )

    best_region = let(
        F.least(F.lit(min_peak), F.array_max(regions["peak"])),
        lambda threshold: F.array_max(
            F.transform(regions, lambda region, i: score_region(threshold, region, i))
        ),
    )
    return let(best_region, extract_text)


def _find_continuation_regions(
    regions: Column, core: Column, best: Column, min_peak: int
) -> Column:
    """Return the dense regions on each side of ``core``, stopping at the first non-continuation.

    A continuation shares the ``main`` or parent element of the ``best`` region and starts like
    prose. An ``article`` element has explicit boundaries, so it is never extended.
    """

    def is_continuation(region: Column) -> Column:
        starts_with_prose = region["opener"].isin(*_ARTICLE_START_TAGS)
        lacks_byline = region["opener"].isin(*sorted(HEADING_TAGS)) | (
            region["opener_length"] >= min_peak
        )
        matches_main = (
            region["in_main"] & best["in_main"] & (starts_with_prose | lacks_byline)
        )
        matches_parent = (
            F.arrays_overlap(region["family"], best["family"]) & starts_with_prose
        )
        matches_parent &= region["in_main"] == best["in_main"]
        return (
            (matches_main | matches_parent)
            & ~region["is_article"]
            & ~best["is_article"]
        )

    def select_contiguous(candidates: Column) -> Column:
        unrelated_starts = F.filter(
            candidates, lambda region: ~is_continuation(region)
        )["start"]
        search_bounds = make_struct(
            above=F.array_max(
                F.array_append(
                    F.filter(unrelated_starts, lambda i: i < core["start"]), -1
                )
            ),
            below=F.array_min(F.filter(unrelated_starts, lambda i: i >= core["end"])),
        )

        def is_within(bounds: Column, start: Column) -> Column:
            return (start > bounds["above"]) & F.coalesce(
                start < bounds["below"], F.lit(True)
            )

        return let(
            search_bounds,
            lambda bounds: F.filter(
                candidates, lambda region: is_within(bounds, region["start"])
            ),
        )

    def is_dense_outside_core(region: Column) -> Column:
        return (region["peak"] >= min_peak) & ~region["start"].between(
            core["start"], core["end"] - 1
        )

    return let(F.filter(regions, is_dense_outside_core), select_contiguous)


def _trim_edge_divs(lines: Column) -> Column:
    """Trim leading and trailing ``div`` lines, such as notices, unless most lines are ``div``s."""
    non_div_indices = F.transform(
        lines, lambda line, place: F.when(line["tag"] != "div", place)
    )
    has_few_divs = 2 * F.size(F.array_compact(non_div_indices)) >= F.size(lines)
    has_paragraphs = F.array_contains(lines["tag"], "p")
    trimmed = F.slice(
        lines,
        F.array_min(non_div_indices) + 1,
        F.array_max(non_div_indices) - F.array_min(non_div_indices) + 1,
    )
    return F.when(has_few_divs & has_paragraphs, trimmed).otherwise(lines)


def _strip_markup(pages: pa.Array, n_blank: int) -> pa.Array:
    string_type = pa.string()
    location_fields = {
        "box": string_type,
        "family": pa.list_(pa.int32()),
        "in_main": pa.bool_(),
    }
    line_type = pa.struct(
        {"text": string_type, "length": pa.int32(), "tag": string_type}
        | location_fields
    )
    return pa.array(
        [extract_page_lines(page, n_blank) for page in pages.to_pylist()],
        pa.list_(line_type),
    )

"""Detect benchmark questions in a corpus, including variants with changed numbers, names or units.

Texts are normalized to *templates*: lowercase tokens, with a typed placeholder in each *slot*
(a number, name or unit). Sliding windows (n-grams) of each document template are hash-joined with
the benchmark windows. Each match gives a candidate *alignment* between item and document, which is
used to compare the full item. Slots must also be consistent: each name or number in the item must
map to a single value in the document. This rejects text that only shares the same structure.

Only built-in expressions are used. The benchmark is broadcast one bounded-size block at a time,
and only documents with a candidate alignment are tokenized a second time.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.functions.arrays import let
from postloom.llm.frames import (
    Annotated,
    document_key,
    run_with_cleanup,
    make_struct,
    materialize_small,
    sanitize_text,
)
from postloom.operators.execution import with_column_no_pushdown
from postloom.operators.joins import broadcast_if_small

PLACEHOLDERS = NAME, NUMBER, UNIT = "<name>", "<number>", "<unit>"

# Spelled-out numbers.
ONES = "one two three four five six seven eight nine".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
OTHER_NUMBERS = (
    """zero ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen
    nineteen hundred thousand million billion dozen half twice""".split()
)

# Unit names (length, area, mass, volume, time, currency, etc.) that can take a plural "s".
UNIT_NAMES = (
    """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard
    mile acre hectare milligram gram kilogram ton tonne ounce pound lb milliliter millilitre liter
    litre cup pint quart gallon second sec minute min hour hr day week month year cent dollar euro
    rupee degree watt volt joule calorie""".split()
)
# Unit symbols and irregular forms.
UNIT_SYMBOLS = (
    """mm cm m km inch inches foot feet ft mi mg g kg oz ml l h mph kph kmh yen percent
    % $ € £ ¥ °""".split()
)

# Words that often start a sentence, so they are not treated as names when capitalized.
SENTENCE_OPENERS = (
    """a an the this that these those each every all some there i you he she it we
    they his her its their my our your how what when where which who why if then so and but or
    after before at by for from in of on to with is are was were do does did can will find
    calculate compute solve given let suppose""".split()
)

_NAME_PART = (
    rf"(?=\p{{Lu}})(?!(?i:{'|'.join(SENTENCE_OPENERS)})\b)\p{{Lu}}\p{{Ll}}\p{{L}}*+"
)
_TOKEN = "|".join(
    [
        rf"{_NAME_PART}(?:(?:\s++|-){_NAME_PART}){{1,2}}",
        r"[\p{L}\p{M}]++(?:(?<=ty)[ -](?:" + "|".join(ONES) + r")\b)?",
        r"\p{N}++(?:[.,:/]\p{N}++)*+",
        "[%$€£¥°]",
    ]
)


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for flagging a document as containing a benchmark item. Lengths are in tokens.

    A document is contaminated if consistent alignments cover at least ``min_coverage`` of the
    item, or if one alignment matches at least ``min_verbatim`` tokens verbatim.

    A window with fewer than ``min_words`` non-slot tokens is too generic for template matching:
    it must match verbatim, and only verbatim text counts toward its coverage. If an alignment has
    any window that meets ``min_words``, every run of at least ``min_words`` template-matching
    tokens is covered, regardless of how many are slots. Items shorter than ``window`` are matched
    in full, and items shorter than ``min_words`` are ignored.
    """

    window: int = 8
    min_words: int = 4
    min_coverage: float = 0.7
    min_verbatim: int = 13
    min_consistency: float = 0.9
    windows_per_broadcast: int = 1_000_000


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of the benchmark items in each document.

    ``benchmark`` has columns ``(item_id, text)``. Each leak contains the ``item_id``; the item's
    ``coverage``; ``n_verbatim``, the maximum number of verbatim tokens in any one alignment; and
    ``reparameterised``, true if a slot value differs. Matching ignores case, punctuation and
    whitespace.

    Null or empty texts on either side never match, and an empty benchmark produces no matches.
    Items are deduplicated by text, keeping the lowest ID. Duplicate documents get the same result.
    """
    leaks = _compute_leaks(documents, benchmark, rules)
    no_leaks = F.array().cast(leaks.schema["leaks"].dataType)

    def build_report(match: Column) -> Column:
        return make_struct(
            contaminated=match.isNotNull(), leaks=F.coalesce(match["leaks"], no_leaks)
        )

    return Annotated.join(documents, leaks).then(build_report).as_columns()


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the documents that ``find_leaks`` would flag, returning only the input columns."""
    flagged = _compute_leaks(documents, benchmark, rules).select(
        "document", F.lit(True).alias("leaks")
    )
    return Annotated.join(documents, flagged).rows_where(lambda match: match.isNull())


def template(text: Column) -> Column:
    """Tokenize and lowercase the text, replacing numbers, units and names with placeholders.

    A name is one to three consecutive capitalized words.
    """
    return F.transform(_tokenize(text), _canonicalize_token)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def _canonicalize_token(token: Column) -> Column:
    lowered = F.lower(token)
    units = [*UNIT_NAMES, *(name + "s" for name in UNIT_NAMES), *UNIT_SYMBOLS]
    numbers = [*ONES, *TENS, *OTHER_NUMBERS, *map("".join, product(TENS, " -", ONES))]
    is_capitalized = (lowered != token) & (F.upper(token) != token)
    is_plain_word = (token >= "a") & (lowered == token) & ~token.isin(*numbers, *units)
    return (
        F.when(is_plain_word, token)
        .when(
            F.ascii(token).between(ord("0"), ord("9")) | lowered.isin(numbers), NUMBER
        )
        .when(lowered.isin(units), UNIT)
        .when(is_capitalized & ~lowered.isin(SENTENCE_OPENERS), NAME)
        .otherwise(lowered)
    )


def _compute_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return ``(document, leaks)`` for each contaminated document."""

    def compute() -> DataFrame:
        items = _prepare_benchmark_items(benchmark)
        index = _build_window_index(items, rules)
        counts_by_length = dict(index.groupBy("length").count().collect())
        n_blocks = max(
            1, math.ceil(sum(counts_by_length.values()) / rules.windows_per_broadcast)
        )
        texts = documents.select(document_key(), sanitize_text().alias("text"))
        doc_windows = _explode_windows(
            _tokenize_and_hash(texts), sorted(counts_by_length) or [rules.window], rules
        )
        block_id = F.pmod("item.hash", F.lit(n_blocks))
        block_leaks = []
        for i in range(n_blocks):
            candidates = materialize_small(
                _find_candidate_alignments(doc_windows, index.filter(block_id == i))
            )
            pairs = _extract_excerpts(texts, candidates).join(
                F.broadcast(items.filter(block_id == i)), "item"
            )
            block_leaks.append(
                materialize_small(
                    _find_leaked_items(_compare_alignments(pairs, rules), rules)
                )
            )
        return (
            reduce(DataFrame.union, block_leaks)
            .groupBy("document", "item.item_id")
            .agg(
                F.max(F.struct("coverage", "n_verbatim", "reparameterised")).alias(
                    "best_case"
                )
            )
            .groupBy("document")
            .agg(
                F.array_sort(F.collect_list(F.struct("item_id", "best_case.*"))).alias(
                    "leaks"
                )
            )
        )

    return run_with_cleanup(documents.sparkSession, compute)


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate and tokenize benchmark items, returning ``(item, tokens, codes)``.

    Name detection depends on capitalization, so each item is expanded into original, lowercase
    and title-case variants.
    """
    items = benchmark.groupBy(sanitize_text().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    case_variants = F.array_distinct(
        F.array("text", F.lower("text"), F.initcap("text"))
    )
    item = make_struct(
        item_id=F.col("item_id"), hash=F.xxhash64("text"), recased=F.col("case") > 0
    )
    exploded = items.select(
        "item_id", F.posexplode(case_variants).alias("case", "text")
    )
    return materialize_small(
        _tokenize_and_hash(exploded.select(item.alias("item"), "text"))
    )


def _build_window_index(items: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Build an index of the sliding windows in all benchmark items."""
    lengths = range(min(rules.min_words, rules.window), rules.window + 1)
    return materialize_small(
        _explode_windows(items, list(lengths), rules)
        .withColumns(
            {"item_length": F.size("tokens"), "word_rich": _has_min_words(rules)}
        )
        .filter(F.col("length") == F.least("item_length", F.lit(rules.window)))
        .selectExpr(
            "key", "item", "item_length", "start AS item_start", "length", "word_rich"
        )
    )


def _tokenize_and_hash(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``tokens`` and ``codes``, the hashes of the canonicalized tokens."""
    tokenized = with_column_no_pushdown(texts, "tokens", _tokenize(F.col("text"))).drop(
        "text"
    )
    token_hashes = F.transform(
        "tokens", lambda token: F.xxhash64(_canonicalize_token(token))
    )
    return with_column_no_pushdown(tokenized, "codes", token_hashes)


def _explode_windows(
    texts: DataFrame, lengths: list[int], rules: ContaminationRules
) -> DataFrame:
    """Explode texts into one row per window, with its ``start``, ``length`` and join ``key``."""
    verbatim_hash = F.xxhash64(F.lower(F.array_join(_slice_window("tokens"), " ")))
    join_key = F.when(
        _has_min_words(rules), F.xxhash64(_slice_window("codes"))
    ).otherwise(verbatim_hash)
    last_start = F.size("tokens") - F.col("length")
    return (
        texts.withColumn("length", F.explode(F.lit(lengths)))
        .withColumn(
            "start",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
        .withColumn("key", join_key)
    )


def _has_min_words(rules: ContaminationRules) -> Column:
    # Operating on whole slices keeps the generated code small enough for the JVM to compile.
    slot_hashes = (F.xxhash64(F.lit(placeholder)) for placeholder in PLACEHOLDERS)
    return (
        F.size(reduce(F.array_remove, slot_hashes, _slice_window("codes")))
        >= rules.min_words
    )


def _slice_window(column: str) -> Column:
    return F.slice(column, F.col("start") + 1, "length")


def _find_candidate_alignments(doc_windows: DataFrame, index: DataFrame) -> DataFrame:
    """Return ``(document, alignments)`` for documents that share a window with a benchmark item."""
    offset = (F.col("start") - F.col("item_start")).alias("distance")
    alignment = F.struct("item", "item_length", "distance", "word_rich")
    return (
        doc_windows.join(F.broadcast(index), "key")
        .groupBy("document", "item", "item_length", offset)
        .agg(F.bool_or("word_rich").alias("word_rich"))
        .groupBy("document")
        .agg(F.collect_list(alignment).alias("alignments"))
    )


def _extract_excerpts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract each alignment's ``excerpt`` of document tokens, starting at item index ``first``."""
    matched_texts = texts.join(
        broadcast_if_small(candidates.select("document")), "document", "left_semi"
    )
    aligned = (
        with_column_no_pushdown(
            matched_texts.join(candidates, "document"),
            "tokens",
            _tokenize(F.col("text")),
        )
        .select("document", "tokens", F.inline("alignments"))
        .withColumn("first", F.greatest(-F.col("distance"), F.lit(0)))
    )
    first_pos = F.col("first")
    excerpt = F.slice(
        "tokens", F.col("distance") + first_pos + 1, F.col("item_length") - first_pos
    )
    # Slice the token array before any rows are copied.
    sliced = with_column_no_pushdown(aligned, "excerpt", excerpt)
    return sliced.select(
        "document", "item", "item_length", "word_rich", "first", "excerpt"
    )


def _compare_alignments(pairs: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Compute each alignment's covered (``places``) and ``verbatim`` item positions, and slots."""

    def compare_token(token: Column, pos: Column) -> Column:
        doc_token = F.get("excerpt", pos - F.col("first"))
        return make_struct(
            kind=_canonicalize_token(token),
            asked=F.lower(token),
            given=F.lower(doc_token),
            fits=F.xxhash64(_canonicalize_token(doc_token)) == F.get("codes", pos),
        )

    def is_verbatim(token: Column) -> Column:
        return token["asked"].eqNullSafe(token["given"])

    verbatim = _find_run_positions(
        F.transform("tokens", is_verbatim), F.least("item_length", F.lit(rules.window))
    )
    match_flags = F.transform(
        "tokens", lambda token: token["fits"] | is_verbatim(token)
    )
    template_positions = _find_run_positions(
        match_flags, F.lit(min(rules.min_words, rules.window))
    )
    positions = F.when(F.col("word_rich"), template_positions).otherwise(
        F.col("verbatim")
    )
    compared = with_column_no_pushdown(
        pairs, "tokens", F.transform("tokens", compare_token)
    )
    covered_tokens = F.transform("places", lambda pos: F.get("tokens", pos))
    return with_column_no_pushdown(
        with_column_no_pushdown(compared, "verbatim", verbatim), "places", positions
    ).select(
        "document",
        "item",
        "item_length",
        "places",
        "verbatim",
        F.forall(covered_tokens, is_verbatim).alias("unchanged"),
        F.filter(covered_tokens, lambda token: token["kind"].isin(*PLACEHOLDERS)).alias(
            "slots"
        ),
    )


def _find_run_positions(flags: Column, min_length: Column) -> Column:
    """Return the zero-based positions within runs of at least ``min_length`` true flags."""

    def collect_runs(gaps: Column) -> Column:
        def get_preceding_run(gap: Column, i: Column) -> Column:
            start = F.coalesce(F.get(gaps, i - 1) + 1, F.lit(0))
            return F.when(
                (gap > start) & (gap - start >= min_length), F.sequence(start, gap - 1)
            )

        return F.flatten(F.array_compact(F.transform(gaps, get_preceding_run)))

    padded = F.array_append(flags, False)
    return let(
        F.array_compact(F.transform(padded, lambda flag, i: F.when(~flag, i))),
        collect_runs,
    )


def _find_leaked_items(alignments: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Return the ``(document, item)`` pairs that meet the coverage or verbatim threshold."""

    def union_arrays(arrays: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(arrays)))

    # Recased variants must match in full: their names are not slots, so name mismatches between
    # matching runs would go undetected.
    is_verifiable = ~F.col("item.recased") | (F.size("places") == F.col("item_length"))
    passes_check = is_verifiable & (
        _compute_slot_consistency(F.col("slots")) >= rules.min_consistency
    )
    is_consistent = F.col("consistent")
    covered_positions = F.when(is_consistent, F.col("places")).otherwise(
        F.col("verbatim")
    )
    item_stats = (
        alignments.withColumn("consistent", passes_check)
        .groupBy("document", "item", "item_length")
        .agg(
            (F.size(union_arrays(covered_positions)) / F.col("item_length")).alias(
                "coverage"
            ),
            F.max(F.size("verbatim")).alias("n_verbatim"),
            F.bool_or(is_consistent & ~F.col("unchanged")).alias("reparameterised"),
        )
    )
    is_leak = (F.col("coverage") >= rules.min_coverage) | (
        F.col("n_verbatim") >= rules.min_verbatim
    )
    return item_stats.filter(is_leak)


def _compute_slot_consistency(slots: Column) -> Column:
    """Compute slot consistency as one minus the ratio of conflicts to slots.

    Each additional document value mapped from the same item value is a conflict, as is each
    additional item name mapped to the same document name. Distinct numbers may map to the same
    value, since they can coincide by chance.
    """

    def count_conflicts(subset: Column, key_field: str) -> Column:
        pairs = F.transform(
            subset, lambda slot: F.concat_ws(" ", slot["asked"], slot["given"])
        )
        return F.size(F.array_distinct(pairs)) - F.size(
            F.array_distinct(subset[key_field])
        )

    name_slots = F.filter(slots, lambda slot: slot["kind"] == NAME)
    n_conflicts = count_conflicts(slots, "asked") + let(
        name_slots, lambda x: count_conflicts(x, "given")
    )
    return 1 - n_conflicts / F.greatest(F.size(slots), F.lit(1))

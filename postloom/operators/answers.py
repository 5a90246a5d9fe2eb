"""Parse the forum's JSON responses for board listings and user submissions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.operators.execution import (
    with_column_no_pushdown,
    repartition_small_input,
)

_CHILD_SCHEMA = "data struct<id string, title string, selftext string, created_utc double, url string>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def parse_pulls(pulls: DataFrame) -> DataFrame:
    """Return one row per delivered pull, with its parsed posts or a rejection reason.

    Valid pulls have ``children`` and a null ``problem``; rejected pulls keep their ``body``.
    Non-object children have null fields. Columns other than ``status_code`` pass through.
    Duplicate deliveries are kept, as most callers tolerate them; the rest use ``deduplicate_pulls``.
    """
    with_digest = repartition_small_input(pulls).withColumn("seal", F.md5("body"))
    parsed = with_column_no_pushdown(
        with_digest, "typed", _parse_body(_listing_schema(f"struct<{_CHILD_SCHEMA}>"))
    )
    # One child of the wrong type fails the typed parse. Fall back to parsing each child as a
    # string, and again as a variant to distinguish objects from strings that contain JSON.
    for name, child_type in {"texts": "string", "values": "variant"}.items():
        fallback = F.when(
            ~_is_fully_parsed("typed"), _parse_body(_listing_schema(child_type))
        )
        parsed = with_column_no_pushdown(parsed, name, fallback)

    def parse_child(text: Column, value: Column) -> Column:
        is_string = F.to_json(value).startswith('"').eqNullSafe(True)
        return F.when(
            ~is_string, F.from_json(text, _CHILD_SCHEMA, _STRICT_JSON_OPTIONS)
        )

    children = F.when(_is_fully_parsed("typed"), _get_children("typed")).when(
        _is_fully_parsed("texts"),
        F.zip_with(
            _get_children("texts"),
            F.coalesce(_get_children("values"), F.array()),
            parse_child,
        ),
    )
    parsed = parsed.withColumn("children", children)
    parsed = with_column_no_pushdown(
        parsed, "any", F.when(F.isnull("children"), _parse_body("string"))
    )
    rejection_reason = (
        F.when(F.col("status_code").isNull(), "no_answer")
        .when(F.col("status_code") != 200, "bad_status")
        .when(F.col("body").isNull(), "no_body")
        .when(F.col("children").isNotNull(), None)
        .when(_has_valid_sentinels(F.col("any.parts")), "no_children")
        .otherwise("malformed_body")
    )
    return parsed.withColumn("problem", rejection_reason).selectExpr(
        *pulls.drop("status_code", "body").columns,
        "problem",
        "if(problem IS NULL, children, NULL) AS children",
        "if(problem IS NULL, NULL, body) AS body",
    )


def deduplicate_pulls(pulls: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per ``pull_id``."""
    return pulls.dropDuplicates(["pull_id"])


def get_rejected_pulls(parsed_pulls: DataFrame, request_col: str) -> DataFrame:
    """Return ``(pull_id, <request_col>, reason, record)`` for the rejected pulls."""
    return parsed_pulls.filter("problem IS NOT NULL").selectExpr(
        "pull_id", request_col, "problem AS reason", "body AS record"
    )


def _listing_schema(child_type: str) -> str:
    return f"struct<seal string, data struct<children array<{child_type}>>>"


def _parse_body(part_type: str) -> Column:
    """Parse the body as the second of three ``parts``, between two sentinels holding its digest.

    ``from_json`` ignores anything after the first value, and a malformed body could close any
    fixed wrapper. A body cannot contain its own digest, so both sentinels stay in place only if
    it is a single JSON value.
    """
    wrapped = F.format_string(
        '{"parts":[{"seal":"%1$s"},%2$s,{"seal":"%1$s"}]}', "seal", "body"
    )
    return F.from_json(
        wrapped, f"parts array<{part_type}>, unparsed string", _STRICT_JSON_OPTIONS
    )


def _has_valid_sentinels(parts: Column) -> Column:
    has_leading, has_trailing = (
        F.get(parts, index).contains(F.col("seal")) for index in (0, 2)
    )
    return ((F.array_size(parts) == 3) & has_leading & has_trailing).eqNullSafe(True)


def _is_fully_parsed(parsed_col: str) -> Column:
    return _has_valid_sentinels(F.col(f"{parsed_col}.parts.seal")) & F.isnull(
        f"{parsed_col}.unparsed"
    )


def _get_children(parsed_col: str) -> Column:
    return F.get(f"{parsed_col}.parts", 1)["data"]["children"]

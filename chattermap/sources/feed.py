"""Parse and validate posts from the collector's log of raw JSON lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermap.functions.rows import evaluate_once
from chattermap.sources.datasets import POST_COLUMNS, POSTS_SCHEMA

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}
_STRING_FIELDS = [name for name, dtype in POST_COLUMNS.items() if dtype == "string"]
# Matches a string field's key, or a Unicode-escaped key, followed by a non-string, non-null value.
_NON_STRING_VALUE = rf'(?:{"|".join(_STRING_FIELDS)}|\\u00\w{{2,20}})"\s*+:\s*+[^"n]'
_JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[\w.+-]++|\s++|.'


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add ``status`` and the five post columns, which are null unless the status is 'ok'.

    The first matching rule sets the status: 'bad_json' if the payload is not a single complete
    JSON object, 'bad_id' if its id is not an unquoted 64-bit integer, 'bad_likes' if it has a
    like count that is not such an integer, and otherwise 'ok'. A non-string value in a string
    field is preserved as its raw JSON text.
    """
    fields = [
        f"IF(status = 'ok', post.{name}, NULL) AS {name}" for name in POST_COLUMNS
    ]
    return _decode_payload(feed).selectExpr("*", *fields).drop("post")


def valid_lines(feed: DataFrame) -> DataFrame:
    """Return ``line_id``, ``received_at`` and the five post columns for each valid line."""
    return (
        parse_feed(feed)
        .where("status = 'ok'")
        .select("line_id", "received_at", *POST_COLUMNS)
    )


def parse_posts_permissive(feed: DataFrame) -> DataFrame:
    """Parse every line that is a JSON object into post columns; type mismatches become null."""
    return (
        _decode_payload(feed)
        .where("status != 'bad_json'")
        .select("post.*")
        .drop("rejected")
    )


def _decode_payload(feed: DataFrame) -> DataFrame:
    post = F.from_json("payload", f"{POSTS_SCHEMA}, rejected string", _STRICT_JSON)
    # String fields accept any JSON value, so with a valid id only the like count can fail to parse.
    status = (
        F.when(~_is_single_json_object(F.col("payload")), "bad_json")
        .when(F.isnull("post.id"), "bad_id")
        .when(F.isnotnull("post.rejected"), "bad_likes")
        .otherwise("ok")
    )
    decoded = feed.withColumn("post", evaluate_once(post)).withColumn(
        "status", evaluate_once(status)
    )

    # Spark reformats numbers and objects in string fields, so reparse those rare lines verbatim.
    needs_reparse = F.col("payload").rlike(_NON_STRING_VALUE) & (
        F.col("status") != "bad_json"
    )
    string_schema = ", ".join(f"{name} string" for name in _STRING_FIELDS)
    reparsed = F.from_json(
        _quote_values("payload"), string_schema, {"allowUnquotedControlChars": "true"}
    )
    verbatim_post = F.col("post")
    for name in _STRING_FIELDS:
        verbatim_post = verbatim_post.withField(
            name, F.coalesce(f"verbatim.{name}", f"post.{name}")
        )
    with_verbatim = decoded.withColumn(
        "verbatim", evaluate_once(F.when(needs_reparse, reparsed))
    )
    return with_verbatim.withColumn("post", verbatim_post).drop("verbatim")


def _quote_values(payload_col: str) -> Column:
    """Rewrite a JSON object so that each non-string, non-null value is quoted as a string."""

    def append_token(state: Column, token: Column) -> Column:
        depth_before, quote = state["depth"], F.lit('"')
        depth_after = (
            depth_before
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        output_token = (
            F.when(
                F.least(depth_before, depth_after) > 1,
                F.regexp_replace(token, r'["\\]', r"\\$0"),
            )
            .when(depth_after > 1, F.concat(quote, token))
            .when(depth_before > 1, F.concat(token, quote))
            .when(token.rlike("^[-0-9tf]"), F.concat(quote, token, quote))
            .otherwise(token)
        )
        return F.struct(
            depth_after.alias("depth"),
            F.concat(state["json"], output_token).alias("json"),
        )

    initial_state = F.struct(F.lit(0).alias("depth"), F.lit("").alias("json"))
    return F.aggregate(
        F.regexp_extract_all(payload_col, F.lit(_JSON_TOKEN), 0),
        initial_state,
        append_token,
    )["json"]


def _is_single_json_object(payload: Column) -> Column:
    """Check for exactly one JSON object, using a sentinel since Spark ignores trailing content."""
    sentinel = F.xxhash64(payload)
    wrapped_payload = F.concat(
        F.lit("["), payload, F.lit(',{"seal":'), sentinel, F.lit("}]")
    )
    items = F.from_json(wrapped_payload, "array<struct<seal: bigint>>", _STRICT_JSON)
    return F.get(items, 1)["seal"].eqNullSafe(sentinel) & payload.rlike(r"\A\s*\{")

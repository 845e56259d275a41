"""The landing zone: raw news API responses, stored unmodified by the poller."""

import secrets
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    least,
    lit,
    posexplode,
    regexp_replace,
    substring,
    when,
    xxhash64,
    zip_with,
)

from newsflow.functions.times import format_utc
from newsflow.operators.rows import select_without_pushdown
from newsflow.sources.schemas import (
    ARTICLE,
    BOOLEAN,
    RESPONSES,
    STRING,
    STRING_ARRAY,
    schema,
)

HTTP_OK = 200
# Spark's default format would truncate the fetch timestamp to milliseconds.
LANDED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
OUTCOMES = ("failed", "corrupt", "without_articles", "usable")

# Maps each bronze column to its source field in an API article.
ARTICLE_FIELD_MAPPING = {
    "title": "title",
    "description": "description",
    "content": "content",
    "url": "url",
    "author": "author",
    "published_at": "publishedAt",
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# In valid JSON, a quote directly before an opening brace either opens a string or is inside one.
_QUOTE_BEFORE_BRACE = r'"(?=\{|\\u007[bB])'


def land_responses(responses: DataFrame, folder: str) -> None:
    """Append `RESPONSES` records to a landing folder as JSON Lines files."""
    responses.write.mode("append").json(folder, timestampFormat=LANDED_TIME_FORMAT)


def read_responses(
    spark: SparkSession, folder: str, since: date | None = None
) -> DataFrame:
    """Read JSON Lines files of `RESPONSES` records. A malformed line becomes a row of nulls.

    If `since` is given, files last modified before that UTC date are skipped.
    """
    filter_options = (
        {"modifiedAfter": f"{since}T00:00:00", "timeZone": "UTC"} if since else {}
    )
    return (
        spark.read.schema(RESPONSES)
        .options(**filter_options)
        .json(folder, recursiveFileLookup=True)
    )


def read_response_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw response bodies, one per file under `source=.../topic=.../`, as `RESPONSES` records.

    Intended for pollers that store only successful responses. `response_id` is a hash of the file
    path, and the file's modification time is used as `fetched_at`.
    """
    file_schema = schema(value=STRING, source=STRING, topic=STRING)
    files = spark.read.schema(file_schema).text(folder, wholetext=True)
    return files.select(
        xxhash64("_metadata.file_path").alias("response_id"),
        "source",
        "topic",
        col("_metadata.file_modification_time").alias("fetched_at"),
        lit(HTTP_OK).alias("http_status"),
        col("value").alias("body"),
    )


def parse_responses(
    responses: DataFrame,
    extra_string_fields: Sequence[str] = (),
    extra_boolean_fields: Sequence[str] = (),
) -> DataFrame:
    """Parse each response `body` into `outcome`, `articles` and `article_count` columns.

    The outcome is `failed` if the status is not 200, `corrupt` if request metadata is missing or
    the body is not exactly one JSON object, `without_articles` if it has no `articles` array, and
    `usable` otherwise. Only `usable` responses have articles. Non-object elements become nulls to
    preserve array positions.
    """
    article_schema = schema(
        **dict.fromkeys(
            [*ARTICLE_FIELD_MAPPING.values(), *extra_string_fields], STRING
        ),
        **dict.fromkeys(extra_boolean_fields, BOOLEAN),
    )

    def parse_element(element: Column, padded_element: Column) -> Column:
        return when(padded_element.startswith("{"), from_json(element, article_schema))

    # As raw text, the string "{}" looks like an object. Left-pad such strings to tell them apart.
    body = col("body")
    is_success = col("http_status").eqNullSafe(HTTP_OK)
    padded = _extract_raw_articles(regexp_replace(body, _QUOTE_BEFORE_BRACE, '" '))
    padded_elements = when(body.rlike(_QUOTE_BEFORE_BRACE), padded).otherwise(
        col("elements")
    )
    request_cols = ["response_id", "source", "topic", "fetched_at"]
    should_parse = least(is_success, *(col(name).isNotNull() for name in request_cols))
    parsed = (
        responses.withColumn(
            "is_whole",
            when(should_parse, _is_single_json_object(body)).otherwise(False),
        )
        .withColumn("elements", when(col("is_whole"), _extract_raw_articles(body)))
        .withColumn("articles", zip_with("elements", padded_elements, parse_element))
    )
    outcome = (
        when(~is_success, "failed")
        .when(~col("is_whole"), "corrupt")
        .when(col("articles").isNull(), "without_articles")
        .otherwise("usable")
    )
    article_count = coalesce(array_size(array_compact("articles")), lit(0))
    return select_without_pushdown(
        parsed,
        *request_cols,
        "http_status",
        outcome.alias("outcome"),
        "articles",
        article_count.alias("article_count"),
    )


def explode_articles(parsed: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per article, with lineage and extraction time.

    Extra fields keep their names. Extra boolean fields are null unless the JSON value is a boolean.
    """
    extracted_at = format_utc(col("fetched_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
    exploded = (
        parsed.withColumn("extracted_at", extracted_at)
        .select("*", posexplode("articles").alias("article_pos", "article"))
        .filter(col("article").isNotNull())
    )
    article = col("article")
    field_names = exploded.schema["article"].dataType.names
    extra_cols = {
        name: article[name]
        for name in field_names
        if name not in ARTICLE_FIELD_MAPPING.values()
    }
    mapped_cols = {
        column: article[name] for column, name in ARTICLE_FIELD_MAPPING.items()
    }
    return exploded.withColumns(mapped_cols | extra_cols).select(
        "response_id",
        "article_pos",
        *ARTICLE.names,
        "extracted_at",
        substring("extracted_at", 1, 10).alias("extraction_date"),
        *extra_cols,
    )


def _is_single_json_object(body: Column) -> Column:
    """Check that the body is exactly one complete JSON object. The result is never null.

    Spark's parser stops after the first value and ignores trailing text. To detect such text, the
    body is wrapped in an array and followed by a random sentinel that it cannot spoof. The sentinel
    is parsed as the second element only if the body is exactly one value.
    """
    sentinel = secrets.token_hex(16)
    values = from_json(
        concat(lit("["), body, lit(f',"{sentinel}"]')),
        STRING_ARRAY,
        _STRICT_JSON_OPTIONS,
    )
    return (body.rlike(r"\A[ \t\r\n]*\{") & (get(values, 1) == sentinel)).eqNullSafe(
        True
    )


def _extract_raw_articles(body: Column) -> Column:
    """Return the elements of the `articles` field as raw strings, or null if it is not an array."""
    return from_json(body, schema(articles=STRING_ARRAY), _STRICT_JSON_OPTIONS)[
        "articles"
    ]

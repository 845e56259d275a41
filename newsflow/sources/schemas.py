"""Explicit schemas. Types are never inferred, so an all-null column keeps its declared type."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the named columns."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def require_schema(df: DataFrame, expected_schema: StructType) -> None:
    """Raise ValueError if an expected column is missing or mistyped. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            "the rows don't have the declared schema: " + "; ".join(mismatches)
        )


ARTICLE = schema(
    source=STRING,
    topic=STRING,
    title=STRING,
    description=STRING,
    content=STRING,
    url=STRING,
    author=STRING,
    published_at=STRING,
)
BRONZE = schema(
    schema(row_id=LONG),
    ARTICLE,
    extracted_at=STRING,
    extraction_date=STRING,
    ingestion_timestamp=TIMESTAMP,
    ingestion_date=DATE,
)
BRONZE_PARTITIONS = ("extraction_date", "topic")
# Lineage from a bronze row back to the landing zone; null for rows from other ingestion paths.
LANDING_ORIGIN = schema(response_id=LONG, article_pos=INT)
ENRICHMENT = schema(
    clean_title=STRING,
    clean_content=STRING,
    sentiment_polarity=FLOAT,
    sentiment_subjectivity=FLOAT,
    sentiment_label=STRING,
    mentioned_commodities=STRING_ARRAY,
    mentioned_tickers=STRING_ARRAY,
    commodity_count=INT,
    ticker_count=INT,
    impact_score=DOUBLE,
    publish_timestamp=TIMESTAMP,
    publish_date=DATE,
    publish_hour=INT,
    publish_day_of_week=INT,
    is_market_hours=BOOLEAN,
)
SILVER = schema(
    BRONZE, ENRICHMENT, transformation_timestamp=TIMESTAMP, transformation_date=DATE
)

RESPONSES = schema(
    response_id=LONG,
    source=STRING,
    topic=STRING,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)
WIRE_MESSAGES = schema(
    item_id=LONG,
    revision=INT,
    message_type=STRING,
    provider=STRING,
    sent_at=TIMESTAMP,
    published_ms=LONG,
    story=schema(headline=STRING, summary=STRING, body=STRING, link=STRING),
    bylines=STRING_ARRAY,
    subjects=STRING_ARRAY,
)
ANALYST_LABELS = schema(
    label_id=LONG, row_id=LONG, analyst=STRING, tone=STRING, labeled_at=TIMESTAMP
)
TICKS = schema(
    tick_id=LONG, symbol=STRING, traded_at=TIMESTAMP, price=DOUBLE, quantity=LONG
)
HOLDINGS = schema(
    position_id=LONG,
    portfolio_id=LONG,
    symbol=STRING,
    notional=LONG,
    opened_at=TIMESTAMP,
    closed_at=TIMESTAMP,
)
LEXICON = schema(word=STRING, polarity_milli=INT, subjectivity_milli=INT)
KEYWORDS = schema(keyword=STRING, commodity=STRING)
TOPICS = schema(topic=STRING, asset_class=STRING, symbol=STRING)
LISTINGS = schema(
    listing_id=LONG,
    symbol=STRING,
    company=STRING,
    sector=STRING,
    venue=STRING,
    valid_from=DATE,
    valid_to=DATE,
)
SESSIONS = schema(
    session_id=LONG,
    venue=STRING,
    trade_date=DATE,
    opens_at=TIMESTAMP,
    closes_at=TIMESTAMP,
)

"""Access to the input tables in a data directory, each stored as `<name>.parquet`."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from newsflow.functions.mentions import may_contain_tickers
from newsflow.operators.enrich import enrich
from newsflow.operators.sentiment import LexiconScorer
from newsflow.plans.full_load import Warehouse
from newsflow.sources import schemas
from newsflow.sources.folders import Folder

INPUT_TABLES = {
    "raw_articles": schemas.BRONZE,
    "api_responses": schemas.RESPONSES,
    "wire_items": schemas.WIRE_MESSAGES,
    "analyst_labels": schemas.ANALYST_LABELS,
    "price_ticks": schemas.TICKS,
    "holdings": schemas.HOLDINGS,
    "sentiment_lexicon": schemas.LEXICON,
    "commodity_keywords": schemas.KEYWORDS,
    "tracked_topics": schemas.TOPICS,
    "listings": schemas.LISTINGS,
    "market_sessions": schemas.SESSIONS,
}

# Default Parquet row group size. A row group is the smallest file split that a task can read.
_ROW_GROUP_BYTES = 128 * 1024**2


def spread(df: DataFrame, path: str) -> DataFrame:
    """Repartition a small table read from `path` so that text processing uses all cores.

    Text processing costs far more than the scan. A table too small to give each core a file or a
    row group is hash-partitioned by its first column. Larger tables keep their scan partitioning.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    has_few_files = 0 < len(df.inputFiles()) < parallelism
    if has_few_files and Folder(spark, path).size() < parallelism * _ROW_GROUP_BYTES:
        return df.repartition(parallelism, df[0])
    return df


@dataclass(frozen=True)
class WarehouseSource:
    """Drop-in replacement for a data directory that takes articles and scores from a warehouse.

    All other tables are still read from `data_dir`.
    """

    data_dir: str
    warehouse: Warehouse

    def __str__(self) -> str:
        return self.data_dir


class InputReader:
    """Reads tables from a data directory with their declared schemas, e.g. `inputs["listings"]`."""

    def __init__(self, spark: SparkSession, data_dir: str | WarehouseSource):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._warehouse = (
            data_dir.warehouse if isinstance(data_dir, WarehouseSource) else None
        )

    def __getitem__(self, name: str) -> DataFrame:
        if self._is_stored(name):
            return self._warehouse.bronze.read()
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self.path(name))

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        if self._is_stored(name):
            return self._warehouse.bronze.path
        return f"{self.data_dir}/{name}.parquet"

    def spread(self, name: str) -> DataFrame:
        """Read the named table, repartitioned for text processing if needed."""
        return spread(self[name], self.path(name))

    @cached_property
    def articles(self) -> DataFrame:
        """Bronze articles, repartitioned for text processing if needed."""
        return self.spread("raw_articles")

    @cached_property
    def scorer(self) -> LexiconScorer:
        """The default scorer, using the data directory's lexicon."""
        return LexiconScorer(self["sentiment_lexicon"])

    @cached_property
    def silver(self) -> DataFrame:
        """The warehouse's silver table, or else lazily enriched rows with unused columns pruned."""
        if self._warehouse:
            return self._warehouse.silver.read()
        return enrich(self.articles, self.scorer)

    @cached_property
    def ticker_news(self) -> DataFrame:
        """`silver` for per-ticker queries. Articles that can't contain a ticker are not scored."""
        if self._warehouse:
            return self.silver.filter("ticker_count > 0")
        return enrich(self.articles.filter(may_contain_tickers()), self.scorer)

    def _is_stored(self, name: str) -> bool:
        return name == "raw_articles" and self._warehouse is not None

"""Run the pipeline from landing through bronze, silver and gold, end to end or stage by stage."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from newsflow.functions.values import quoted, to_sql_literal
from newsflow.operators.enrich import DEFAULT_ENRICHMENT_CONFIG, EnrichmentConfig
from newsflow.operators.sentiment import Scorer
from newsflow.plans.bronze import (
    PENDING_SILVER_DAYS,
    BronzeLoader,
    BronzeReport,
    bronze_table,
)
from newsflow.plans.gold import GOLD_SCHEMAS, TOP_ARTICLES, gold_table, refresh_gold
from newsflow.plans.silver import SilverReport, load_silver, silver_table
from newsflow.sources.folders import Folder
from newsflow.sources.landing import read_responses
from newsflow.sources.named_table import CatalogTable, get_table_location


class Warehouse:
    """The standard layout: `bronze`, `silver` and the `gold` tables under one root folder.

    If `schema` is given, the tables are also registered in that catalog schema as `bronze`,
    `silver` and `gold_...`, and every load through this object is visible to queries by name.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark = spark
        self.tables = {
            "bronze": bronze_table(spark, f"{root}/bronze"),
            "silver": silver_table(spark, f"{root}/silver"),
            **{name: gold_table(spark, f"{root}/gold", name) for name in GOLD_SCHEMAS},
        }
        if schema:
            location = to_sql_literal(Folder(spark, root).full_path())
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION {location}"
            )
            for name, table in self.tables.items():
                self.tables[name] = CatalogTable(table, f"{quoted(schema)}.{name}")
        self.bronze, self.silver = self.tables["bronze"], self.tables["silver"]
        self.gold = {name: self.tables[name] for name in GOLD_SCHEMAS}

    @classmethod
    def from_catalog(cls, spark: SparkSession, schema: str) -> "Warehouse":
        """Open the warehouse registered under `schema`, resolving its location from the catalog."""
        bronze_path = get_table_location(spark, f"{quoted(schema)}.bronze")
        return cls(spark, bronze_path.removesuffix("/bronze"), schema)


@dataclass(frozen=True)
class LoadReport:
    """Row counts for each pipeline stage."""

    bronze: BronzeReport
    silver: SilverReport
    gold: dict[str, int]


def bronze_to_silver(
    warehouse: Warehouse,
    scorer: Scorer,
    config: EnrichmentConfig = DEFAULT_ENRICHMENT_CONFIG,
    since: date | None = None,
) -> SilverReport:
    """Enrich and load the bronze rows missing from silver, including any columns added to bronze.

    If `since` is given, read only rows extracted on or after that date, plus earlier dates that
    bronze loads have appended to since this stage last completed.
    """
    bronze = warehouse.bronze
    source_df = bronze.read_evolved()
    pending_dates = bronze.folder.read_note(PENDING_SILVER_DAYS)
    whole_history = not since or pending_dates is None
    if not whole_history:
        extraction_date = col("extraction_date")
        source_df = source_df.filter(
            (extraction_date >= since.isoformat()) | extraction_date.isin(pending_dates)
        )
    report = load_silver(
        source_df, warehouse.silver, scorer, config, whole_history=whole_history
    )
    bronze.folder.write_note(PENDING_SILVER_DAYS, [])
    return report


def run_full_load(
    landing_folder: str,
    warehouse: Warehouse,
    scorer: Scorer,
    config: EnrichmentConfig = DEFAULT_ENRICHMENT_CONFIG,
    top_n: int = TOP_ARTICLES,
    since: date | None = None,
    extra_texts: Sequence[str] = (),
    extra_flags: Sequence[str] = (),
) -> LoadReport:
    """Bring all three layers up to date with the landing folder.

    Each stage determines what is missing from the tables themselves, so a run that fails at any
    point can be recovered by rerunning it. If `since` is given, only files landed on or after that
    date are read, so routine runs avoid scanning the full history. `extra_texts` and `extra_flags`
    name additional string and boolean article fields to keep in bronze and silver.
    """
    responses_df = read_responses(warehouse.spark, landing_folder, since)
    return LoadReport(
        BronzeLoader(warehouse.bronze, extra_texts, extra_flags).load(responses_df),
        bronze_to_silver(warehouse, scorer, config, since),
        refresh_gold(warehouse.silver, warehouse.gold, top_n),
    )

"""A searchable archive of the latest version of every article, ranked by BM25."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    log1p,
    size,
    sort_array,
)

from newsflow.functions.identity import ARRIVAL_ORDER, TEXT_FIELDS, has_url
from newsflow.functions.scores import round_score
from newsflow.functions.text import joined, tokens
from newsflow.operators.joins import prepare_lookup_table
from newsflow.operators.ranking import first_per_group, top_n_per_group
from newsflow.workspace import IntermediateStore

# Standard BM25 parameters: k1 (term frequency saturation) and b (length normalization).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
# Maximum number of query terms to push down to the scan, so it can skip unrelated postings.
_MAX_PUSHED_TERMS = 1000


class ArchiveIndex:
    """An inverted index in one folder: `articles`, `postings` sorted by term, and `totals`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def build(self, bronze: DataFrame) -> None:
        """Index each URL's latest row in a new folder. A common term may span many files."""
        store = IntermediateStore()
        latest = first_per_group(
            bronze.filter(has_url()), ["url"], list(map(desc, ARRIVAL_ORDER))
        )
        documents, _ = store.save(
            latest.select(
                "row_id", "url", "title", tokens(joined(*TEXT_FIELDS)).alias("terms")
            )
            .withColumn("length", size("terms"))
            .withColumn("terms", sort_array("terms"))
        )
        postings = _postings(documents).repartitionByRange("term", "row_id")
        postings.sortWithinPartitions("term", "row_id").write.parquet(
            f"{self._folder}/postings"
        )
        documents.select("row_id", "url", "title").write.parquet(
            f"{self._folder}/articles"
        )
        corpus_stats = documents.agg(
            count("*").alias("articles"), avg("length").alias("mean_length")
        )
        corpus_stats.write.parquet(f"{self._folder}/totals")
        store.keep_only()

    def search(self, queries: DataFrame, length: int = 100) -> DataFrame:
        """Return the `length` most relevant articles for each `search` value in `queries`.

        A query's terms are the distinct tokens in the `text` column of its rows. Ties are broken
        by lowest `row_id`.
        """
        query_terms = queries.select(
            "search", explode(tokens("text")).alias("term")
        ).distinct()
        query_terms = prepare_lookup_table(query_terms)
        postings = self._read("postings")
        pushdown_terms = (
            query_terms.select("term").distinct().take(_MAX_PUSHED_TERMS + 1)
        )
        if len(pushdown_terms) <= _MAX_PUSHED_TERMS:
            postings = postings.filter(
                col("term").isin([row.term for row in pushdown_terms])
            )

        doc_count, mean_length = self._read("totals").first()
        doc_freq = count("*")
        term_freq = col("occurrences")
        idf = log1p((doc_count - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
        term_idfs = prepare_lookup_table(
            postings.join(query_terms, "term").groupBy("search", "term").agg(idf)
        )
        length_norm = SATURATION * (
            1 - LENGTH_WEIGHT + LENGTH_WEIGHT * col("length") / mean_length
        )
        term_score = (
            col("rarity") * (SATURATION + 1) * term_freq / (term_freq + length_norm)
        )
        matches = postings.join(term_idfs, "term").groupBy("search", "row_id")
        sort_order = [round_score("relevance").desc(), "row_id"]
        scored = matches.agg(F.sum(term_score).alias("relevance"))
        hits = prepare_lookup_table(
            top_n_per_group(scored, ["search"], sort_order, length, "hit_rank")
        )
        results = self._read("articles").join(hits, "row_id")
        return results.select(
            "search", "hit_rank", "row_id", "url", "title", "relevance"
        )

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/{name}")


def _postings(documents: DataFrame) -> DataFrame:
    """Count terms per document without a shuffle, by run-length encoding the sorted `terms`."""
    run_starts = """
        filter(sequence(0, length), at -> get(terms, at) IS DISTINCT FROM get(terms, at - 1))
    """
    term_counts = """
        inline(transform(slice(starts, 2, length), (next, run) ->
            struct(terms[next - 1] AS term, next - starts[run] AS occurrences)))
    """
    return documents.withColumn("starts", expr(run_starts)).selectExpr(
        term_counts, "row_id", "length"
    )

"""Queries that apply the training-data operators to the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, regexp_replace

from newsflow.inputs import spread
from newsflow.llm import chat, impact_search, url_filter
from newsflow.llm.decontamination import find_leaks
from newsflow.llm.extraction import extract_main_text, fit_extractor
from newsflow.llm.language import fit_language_model
from newsflow.llm.packing import split_documents, pack_pieces
from newsflow.llm.segmentation import count_words
from newsflow.llm.simhash import find_near_duplicate_groups
from newsflow.llm.token_files import read_token_files, write_token_files
from newsflow.llm.tokens import read_tokenizer
from newsflow.llm.toxicity import fit_toxicity_model
from newsflow.workspace import new_work_folder

SEQUENCE_LENGTH = 1024
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
FILE_TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 1
CHAT_TOKENIZER = "byte_bpe_50k.json"
URL_RULES = {
    "org/": url_filter.ALLOW,
    "example.org/es/": url_filter.BLOCK,
    "example.org/en/1": url_filter.BLOCK,
    "com/fr/": url_filter.ALLOW,
    "com/de/": url_filter.BLOCK,
}


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the data directory, partitioned to use all cores."""
    path = f"{str(sf_dir).rstrip('/')}/{name}.parquet"
    return spread(spark.read.parquet(path), path)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return contaminated documents, with one row per benchmark item they contain."""
    documents = read_table(spark, sf_dir, "documents")
    return find_leaks(documents, read_table(spark, sf_dir, "benchmark")).drop(
        "text_digest"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece with its position in a training sequence and token checksum."""
    documents = read_table(spark, sf_dir, "documents")
    tokenizer = read_tokenizer(PACKING_TOKENIZER)
    pieces = split_documents(documents, tokenizer, SEQUENCE_LENGTH, PACKING_END_ID)
    checksum = crc32("ids").alias("ids_crc32")
    checksummed = pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    return pack_pieces(checksummed, SEQUENCE_LENGTH)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages that mark up their article."""
    pages = read_table(spark, sf_dir, "pages")
    extracted = extract_main_text(pages, fit_extractor(pages)).select(
        "page_id", "url", "text"
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def formatted_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations into token-budgeted windows and digest the content read back."""
    return chat.compute_conversation_digests(
        chat.format_conversations(conversations, read_tokenizer(CHAT_TOKENIZER))
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_toxicity_model(
        documents, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    score = model.score("text").alias("score")
    scored = documents.select("doc_id", held_out.alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(1, of=3)
    prediction = fit_language_model(documents.filter(~held_out)).identify("text")
    return documents.select(
        "doc_id",
        held_out.alias("held_out"),
        prediction["language"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each one's position and checksum."""
    documents = read_table(spark, sf_dir, "documents")
    corpus_path = new_work_folder(spark, "tokens")
    write_token_files(
        documents, corpus_path, read_tokenizer(FILE_TOKENIZER), FILE_END_ID
    )
    return (
        read_token_files(spark, corpus_path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each URL as allowed or blocked, segmenting names with the page text vocabulary."""
    pages = read_table(spark, sf_dir, "pages")
    keywords = url_filter.BLOCKED_HOST_KEYWORDS
    word_counts = count_words(pages, regexp_replace("html", "<[^<>]*>", " "))
    urls = pages.select("page_id", "url")
    words = url_filter.tokenize_urls(
        urls, url_filter.boost_keyword_counts(word_counts, keywords)
    )
    model = url_filter.fit_url_model(
        words, url_filter.labels_from_keywords(words, keywords)
    )
    return url_filter.classify_urls(urls, words, model, URL_RULES).drop("url")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by integer inner product."""
    vectors = impact_search.quantize_embeddings(
        read_table(spark, sf_dir, "embeddings"), scale=1024
    )
    queries = vectors.filter(col("vec_id") % 100 == 0)
    return impact_search.search_index(impact_search.build_index(vectors), queries, k=10)


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)

"""Allow or block URLs using explicit rules, falling back to naive Bayes on the words in the URL.

The host and path are segmented into words, so `bestcasinobonus` yields three tokens for the
classifier. Model weights are stored as a table and joined to the words of each distinct address.
"""

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    exp,
    explode,
    lit,
    log,
    regexp_extract,
    struct,
    translate,
    when,
    zeroifnull,
)

from newsflow.llm.segmentation import extract_letter_runs, segment_names
from newsflow.llm.texts import text_digest, sanitize_text
from newsflow.workspace import IntermediateStore, materialize_as_table

ALLOW, BLOCK = "allow", "block"

# Common hostname keywords of gambling, pornography, pharmacy spam, advertising and fraud sites.
BLOCKED_HOST_KEYWORDS = (
    *(
        "bet",
        "bets",
        "betting",
        "casino",
        "gambling",
        "jackpot",
        "lottery",
        "poker",
        "slots",
    ),
    *("adult", "escort", "porn", "xxx"),
    *("cialis", "pills", "viagra"),
    *("ads", "adserver", "popunder", "tracker"),
    *("keygen", "malware", "payday", "phishing", "spam", "warez"),
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MIN_KEYWORD_FREQUENCY = 1e-5


@dataclass(frozen=True)
class UrlModel:
    """Log odds of blocking a URL: a `prior` plus a `weight` for each (`part`, `word`) pair."""

    prior: float
    weights: DataFrame


def url_host() -> Column:
    """Extract the host from `url`: after the first `://`, up to `/`, `?` or `#`, lowercasing A-Z."""
    host = regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path() -> Column:
    """Extract the path from `url`, up to `?` or `#`. Like the host, it is empty without `://`."""
    return regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, 2)


def longest_matching_rule(rules: Collection[str]) -> Column:
    """Return the longest rule (e.g. `example.org/news/`) matching `host` and `path`, or null.

    A rule matches its host and all subdomains if its path is a prefix of `path`. Ties are broken
    alphabetically.
    """
    matches = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        host, slash, path = rule.partition("/")
        host_matches = concat(lit("."), "host").endswith(f".{host}")
        matches.append(when(host_matches & col("path").startswith(slash + path), rule))
    return coalesce(*matches, lit(None).cast("string"))


def boost_keyword_counts(
    word_counts: DataFrame, keywords: Collection[str]
) -> DataFrame:
    """Materialize a copy of the word counts with each keyword raised to a minimum frequency."""
    store = IntermediateStore()
    saved_counts, metrics = store.save(
        word_counts.select("word", "count"), total=F.sum("count")
    )
    min_count = 1 + int((metrics["total"] or 0) * _MIN_KEYWORD_FREQUENCY)
    keyword_table = pa.table({"word": pa.array(keywords, pa.string())})
    keyword_counts = saved_counts.sparkSession.createDataFrame(
        keyword_table
    ).withColumn("count", lit(min_count))
    return store.finish(
        saved_counts.union(keyword_counts)
        .groupBy("word")
        .agg(F.max("count").alias("count"))
    )


def tokenize_urls(urls: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Materialize one row per `word` in the host or path (`part`) of each distinct `address`."""
    store = IntermediateStore()
    parts = create_map(lit("host"), url_host(), lit("path"), url_path())
    distinct_parts = urls.select(
        _address_key(), explode(parts).alias("part", "text")
    ).distinct()
    names, _ = store.save(
        distinct_parts.select(
            "address", "part", explode(extract_letter_runs("text")).alias("name")
        )
    )
    segmented, _ = store.save(segment_names(names, word_counts))
    words = names.join(segmented, "name")
    return store.finish(words.select("address", "part", explode("words").alias("word")))


def labels_from_list(url_list: DataFrame) -> DataFrame:
    """Build `fit_url_model` labels from (`url`, `blocked`) rows; conflicts resolve to blocked."""
    labels = url_list.select(_address_key(), col("blocked").cast("boolean")).dropna()
    return labels.groupBy("address").agg(F.max("blocked").alias("blocked"))


def labels_from_keywords(words: DataFrame, keywords: Collection[str]) -> DataFrame:
    """Build weak labels when no list exists: block an address if any host word is a keyword.

    The classifier then learns the words that co-occur with the keywords (McCallum and Nigam, 1999).
    """
    is_host_keyword = (col("part") == "host") & col("word").isin(list(keywords))
    return words.groupBy("address").agg(F.max(is_host_keyword).alias("blocked"))


def fit_url_model(
    words: DataFrame, labels: DataFrame, smoothing: float = 1.0
) -> UrlModel:
    """Fit multinomial naive Bayes on the `tokenize_urls` output for all labelled addresses.

    Each word gets a pseudocount of `smoothing`, split in proportion to class size so that rare
    words are not biased toward the minority class. Without labels, nothing is blocked.
    """
    store = IntermediateStore()
    class_aggs = {"blocked": count_if("blocked"), "allowed": count_if(~col("blocked"))}
    labels, url_counts = store.save(labels, **class_aggs)
    counts, totals = store.save(
        words.join(labels, "address")
        .groupBy("part", "word")
        .agg(*(count.alias(name) for name, count in class_aggs.items())),
        **{name: zeroifnull(F.sum(name)) + 1 for name in class_aggs},
    )
    smoothing_term = smoothing / sum(totals.values())
    p_blocked, p_allowed = (
        col(name) / totals[name] + smoothing_term for name in class_aggs
    )
    store.keep_only(counts)
    prior = math.log((url_counts["blocked"] + 1) / (url_counts["allowed"] + 1))
    return UrlModel(
        prior, counts.select("part", "word", log(p_blocked / p_allowed).alias("weight"))
    )


def classify_urls(
    urls: DataFrame, words: DataFrame, model: UrlModel, rules: Mapping[str, str]
) -> DataFrame:
    """Add or replace the columns `host`, `path`, `rule`, `verdict` and `block_probability`.

    `words` is the `tokenize_urls` output for `urls`, and `rules` maps each rule to its verdict.
    If no rule matches, a URL is blocked when that is the more probable class; ties are allowed.
    Unknown words are ignored, so a null, empty or wordless URL gets the prior. All rows, including
    duplicates, are kept with their other columns unchanged, and empty input gives empty output.
    Long URLs are not truncated.
    """
    weighted_words = words.join(model.weights, ["part", "word"])
    evidence = materialize_as_table(
        weighted_words.groupBy("address").agg(F.sum("weight").alias("evidence"))
    )
    log_odds = F.round(zeroifnull("evidence") + model.prior, 9)
    rule_verdicts = [
        when(col("rule") == rule, verdict) for rule, verdict in rules.items()
    ]
    model_verdict = when(log_odds > 0, BLOCK).otherwise(ALLOW)

    base_df = urls.drop("host", "path", "rule", "verdict", "block_probability")
    parsed = base_df.select(
        struct("*").alias("row"),
        _address_key(),
        url_host().alias("host"),
        url_path().alias("path"),
    )
    return (
        parsed.withColumn("rule", longest_matching_rule(rules))
        .join(evidence, "address", "left")
        .withColumn("verdict", coalesce(*rule_verdicts, model_verdict))
        .withColumn("block_probability", 1 / (1 + exp(-log_odds)))
        .select("row.*", "host", "path", "rule", "verdict", "block_probability")
    )


def _address_key() -> Column:
    """Hash host and path into a join key, fixed-size because it is repeated for every word."""
    return text_digest(concat(url_host(), url_path())).alias("address")

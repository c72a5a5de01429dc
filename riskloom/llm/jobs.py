"""Jobs that run each corpus operator with production settings on the tables in a data directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import format_literals
from riskloom.llm import mixing, toxicity
from riskloom.llm.decontamination import contamination, find_longest_matches
from riskloom.llm.html_text import extract_text
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.line_dedup import dedup_lines
from riskloom.llm.simhash import find_near_duplicates
from riskloom.llm.substring_dedup import remove_repeats
from riskloom.llm.tables import read_table, stored
from riskloom.llm.url_filter import filter_urls
from riskloom.llm.vector_search import find_nearest_vectors

# Crawl policy rules as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Adult, tracking, gambling and spam sites, blocked unless a rule overrides it.
BLOCKED_HOSTS = tuple(
    f"{site}.example.{suffix}"
    for site in (
        "adult-x",
        "ads-track",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for suffix in ("com", "net", "org")
)
# Hold out a quarter of the labels from training so they can be used for evaluation.
IS_HELD_OUT = "crc32(string(doc_id)) % 4 = 2"


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    values = ", ".join(f"({format_literals(rule)})" for rule in URL_RULES)
    rules = spark.sql(f"VALUES {values} AS rules(verdict, host, path)")
    blocklist = spark.sql(
        f"SELECT explode(array({format_literals(BLOCKED_HOSTS)})) AS host"
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, rules, blocklist).drop("url")


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_text(read_table(spark, data_dir, "pages"))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the held-out set."""
    return read_table(spark, data_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, load_training_labels(spark, data_dir))
    predicted = f"int(score >= {toxicity.TOXICITY_THRESHOLD}D) AS predicted"
    return model.score(docs).selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", predicted, "log_ratio"
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    neighbours = find_nearest_vectors(vectors, vectors.filter("vec_id % 100 = 0"), k=10)
    return neighbours.withColumnRenamed("distance", "score")


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and hash of the matching item ids."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination(docs, items).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def locate_benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length and position of the longest exact match for every benchmark item suffix."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_longest_matches(docs, items)


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def report_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, matched by name (base) or notice text, with a confidence score."""
    to_csv_sql = "array_join(sort_array(array_distinct({})), ',')".format
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places.start) AS first_word",
        "array_max(places.start) AS last_word",
        f"{to_csv_sql('places.label')} AS base_labels",
        f"{to_csv_sql('concat(places.label, matches.label)')} AS labels",
        "IF(size(places) > 0, 1D, coalesce(array_max(matches.containment), 0D)) AS score",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster id."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def plan_mixture(docs: DataFrame) -> DataFrame:
    """Return each document's source, language, topic, token count and sampling result.

    The document text is scanned only once.
    """
    profiles = mixing.profile_documents(docs.select("doc_id", "source", "lang", "text"))
    return mixing.sample_mixture(stored(profiles.drop("text")))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's inclusion probability for the balanced sample and whether it was selected."""
    return plan_mixture(read_table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and a hash of its remaining text."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    clean_text = r"trim(regexp_replace(coalesce(text, ''), r'\s\s+|[\t-\r]', ' '))"
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({clean_text}, 256) AS kept_sha256"
    )

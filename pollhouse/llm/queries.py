"""Queries that run the corpus operators with production settings on full tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.llm.language_model import score_documents
from pollhouse.llm.licenses import scan_licenses
from pollhouse.llm.mixing import MixConfig, mix_sources
from pollhouse.llm.neighbours import nearest_neighbours
from pollhouse.llm.phrase_index import build_index, find_passages
from pollhouse.llm.repeats import remove_repeats
from pollhouse.llm.similarity import find_near_duplicates
from pollhouse.llm.text import assign_fold
from pollhouse.llm.token_files import read_tokens, write_tokens
from pollhouse.llm.toxicity import train_classifier
from pollhouse.llm.url_filter import classify_pages
from pollhouse.storage.files import escape_glob
from pollhouse.storage.scratch import new_folder, temporary_folder

END_TOKEN_ID = 2

# Sources that are not listed under a curated domain are web text.
MIX_CONFIG = MixConfig(
    domains={
        f"src{number}": domain
        for number, domain in enumerate(
            ["books"] * 3 + ["news"] * 4 + ["science"] * 2, 1
        )
    },
    weights={
        "domain": {"web": 5, "books": 2, "news": 1.5, "science": 1.5},
        "lang": {"en": 5, "de": 2, "fr": 2, "es": 2},
    },
    corpus_share=0.8,
    max_epochs=2,
    seed=17,
)

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_corpus_table(
    spark: SparkSession, sf_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table ``<name>.parquet`` from a data directory."""
    return spark.read.parquet(escape_glob(f"{str(sf_dir).rstrip('/')}/{name}.parquet"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample documents according to ``MIX_CONFIG`` and return one row per draw."""
    return mix_sources(read_corpus_table(spark, sf_dir), MIX_CONFIG).draws


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents. Return per-document counts and a hash of the kept text."""
    return remove_repeats(read_corpus_table(spark, sf_dir), length=50).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base phrase positions and the labels of all its license notices."""
    scans = scan_licenses(read_corpus_table(spark, sf_dir))
    return scans.withColumn(
        "base", F.expr("filter(detections, found -> found.is_base)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that match ten-word benchmark windows, and summarize the matched items."""
    return measure_contamination(
        read_corpus_table(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    )


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models trained on six of seven folds."""
    scores = score_documents(
        read_corpus_table(spark, sf_dir),
        is_training=assign_fold("doc_id", 7) != 2,
        order=3,
    )
    held_out = "NOT is_training AS held_out"
    base_score = "unigram_score AS base_score"
    return scores.selectExpr(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", base_score, "score"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by applying ``URL_RULES`` to its URL and those of its aliases."""
    rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rules))
        .toDF("action", "host", "path")
    )
    return classify_pages(read_corpus_table(spark, sf_dir, "pages"), rules)


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return find_near_duplicates(read_corpus_table(spark, sf_dir)).members.select(
        "doc_id", "n_shingles", "component_id"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on four of five folds of the labels."""
    return toxicity(
        read_corpus_table(spark, sf_dir), read_corpus_table(spark, sf_dir, "labels")
    )


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus to token files and return each document's offset, length and checksum."""
    return round_trip_tokens(
        read_corpus_table(spark, sf_dir), new_folder(spark, "tokens")
    )


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a classifier with one of five label folds held out, then score all documents."""
    held_out = assign_fold("doc_id", 5) == 0
    scores = train_classifier(documents, labels.filter(~held_out)).score(documents)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def measure_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Index the documents and search for benchmark items. ``n_near_items`` counts items that only match with slop."""
    with temporary_folder(documents.sparkSession, "phrase-index") as index_dir:
        matches = find_passages(build_index(documents, index_dir), benchmark, window=10)
    exact_items_sql = "sort_array(array_distinct(array_compact(filter(matches, match -> match.is_exact).item_id)))"
    return matches.withColumn("items", F.expr(exact_items_sql)).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "bigint(size(array_except(array_compact(matches.item_id), items))) AS n_near_items",
    )


def round_trip_tokens(documents: DataFrame, path: str) -> DataFrame:
    """Write the documents' token ids to ``path``, read them back, and return their offsets, lengths and checksums."""
    write_tokens(documents, path, END_TOKEN_ID)
    tokens = read_tokens(documents.sparkSession, path)
    return tokens.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")

"""Predefined corpus jobs with production settings, over the ``documents``, ``pages`` and ``benchmark`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)
from pyspark.sql.types import StringType

from farepick.functions.sql import create_literal_df
from farepick.llm.decontamination import flag_contamination
from farepick.llm.exact_dedup import ExactDeduplicator
from farepick.llm.html_extraction import extract_main_text
from farepick.llm.language_id import (
    identify_languages,
    identify_page_languages,
    is_accepted_language,
)
from farepick.llm.language_profiles import fit_language_profiles
from farepick.llm.licenses import scan_licenses
from farepick.llm.mixing import SourceMix, SourceSizes
from farepick.llm.secret_scan import PATTERN_KINDS, find_secrets
from farepick.llm.simhash import find_near_duplicate_groups
from farepick.llm.token_files import TokenFileReader, write_token_files
from farepick.llm.url_filter import ALLOW, BLOCK, classify_urls
from farepick.sources.workspace import new_scratch_path

BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_standard_mix(documents: DataFrame) -> SourceMix:
    """Build a mix of 1.5 times the corpus word count, with source weights cycling 5, 2, 1 and at most two epochs."""
    sizes = SourceSizes(documents)
    return SourceMix(
        sizes, sizes.weighted_in_turn(SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS
    )


def export_tokens(
    documents: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to a new ``folder`` (a shared scratch path by default) and read back their document index."""
    spark = documents.sparkSession
    folder = folder or new_scratch_path(documents.sparkSession, "tokens")
    write_token_files(
        documents,
        folder,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )
    return (
        TokenFileReader(spark, folder)
        .documents(with_ids=False)
        .withColumn("folder", lit(folder))
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels, restriction ``score`` and the positions of ``BASE_PHRASES`` matches."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["word"]).alias("first_word"),
        array_max(base_notices["word"]).alias("last_word"),
        array_join(array_sort(array_distinct(base_notices["label"])), ",").alias(
            "base_labels"
        ),
        array_join("licenses", ",").alias("labels"),
        col("restriction").alias("score"),
        array_join("expressions", "; ").alias("expressions"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share 13 consecutive words with a benchmark item, allowing up to two substitutions."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contamination(documents, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document (``doc_id``) and page (``page_id``); the other id is null.

    Pages use their markup, suffix and host as additional signals, and documents use their source. A document's ``lang``
    is only used as a training label when fitting the language profiles.
    """
    documents = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages")
    profiles = fit_language_profiles(documents)
    doc_languages = identify_languages(
        documents.select("doc_id", "text", "source"), profiles, host=col("source")
    )
    page_languages = identify_page_languages(
        pages.select("page_id", "url", "html"), profiles
    )
    combined = doc_languages.unionByName(page_languages, allowMissingColumns=True)
    return combined.select(
        "doc_id",
        "page_id",
        "declared",
        "language",
        "confidence",
        is_accepted_language().alias("accepted"),
    )


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return each one's location, length and checksum as decoded from them."""
    return export_tokens(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule or blocked word."""
    rules = create_literal_df(
        spark, URL_RULES, dict.fromkeys(["host", "path", "verdict"], StringType())
    )
    classified = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_word"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mix takes from each document, along with its source's size and target."""
    usage = build_standard_mix(read_table(spark, data_dir, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the documents through a new deduplicator and map each one to the row retained for its group."""
    decisions = ExactDeduplicator(
        spark, f"{data_dir}/documents.parquet", new_scratch_path(spark, "dedup")
    ).catch_up()
    return decisions.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def _format_secrets(secrets: Column) -> Column:
    return array_join(
        transform(secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of pattern matches. Secret values are omitted."""
    return find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(_filter_secrets_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(_format_secrets(_filter_secrets_by_kind(*PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_secrets(col("secrets")).alias("spans"),
    )

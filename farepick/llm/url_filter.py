"""URL filtering against allowlists and blocklists of any size, without joining the pages."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    left,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    when,
)
from pyspark.sql.types import StringType

from farepick.functions.sql import quoted, create_literal_df
from farepick.llm.addresses import extract_host, extract_hostname, extract_path
from farepick.llm.bloom_cascade import filter_listed_keys
from farepick.llm.tasks import temp_column_name

# A lookup key is one of these five-character prefixes, followed by a rule or a word.
ALLOW, BLOCK, _WORD = "allow", "block", "word:"

# Hostname keywords that indicate gambling, adult, piracy and spam sites.
BLOCKED_HOST_WORDS = (
    "betting",
    "casino",
    "cialis",
    "escort",
    "phishing",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)


def _key_type(key: Column) -> Column:
    return substring(key, 1, len(_WORD))


def _key_value(key: Column) -> Column:
    return substr(key, lit(len(_WORD) + 1))


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    rules = rules.select(
        translate("host", ascii_uppercase, ascii_lowercase).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    is_well_formed = col("host").rlike(r"\A[^/]+\z") & col("path").rlike(r"\A(/|\z)")
    return rules.filter(is_well_formed & col("verdict").isNotNull())


def _candidate_rule_keys(rules: DataFrame, host: Column, path: Column) -> Column:
    """Build a URL's candidate keys by truncating its host and path to each label count and path length in ``rules``."""
    shapes = rules.select(
        "verdict",
        size(split("host", r"\.")).alias("n_labels"),
        F.length("path").alias("length"),
    )
    shapes = shapes.groupBy("verdict", "n_labels").agg(collect_set("length")).collect()
    if invalid_verdicts := {verdict for verdict, _, _ in shapes} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A rule's verdict must be {ALLOW} or {BLOCK}, not {min(invalid_verdicts)}"
        )

    def build_keys(verdict: str, n_labels: int, path_lengths: list[int]) -> Column:
        prefix = concat(lit(verdict), substring_index(host, ".", -n_labels))
        return transform(
            lit(sorted(path_lengths)), lambda length: concat(prefix, left(path, length))
        )

    return concat(
        array().cast("array<string>"), *(build_keys(*shape) for shape in sorted(shapes))
    )


def _longest_matching_rule(keys: Column) -> Column:
    def build_sort_key(key: Column) -> Column:
        rule = _key_value(key)
        host_length = F.length(substring_index(rule, "/", 1))
        return struct(
            F.length(rule),
            host_length,
            _key_type(key).alias("verdict"),
            rule.alias("rule"),
        )

    return array_max(
        transform(F.filter(keys, lambda key: _key_type(key) != _WORD), build_sort_key)
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: Iterable[str] = BLOCKED_HOST_WORDS,
    url_col: str = "url",
    max_filter_bytes: int = 256 << 20,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule``, ``blocked_word`` and ``verdict``.

    ``rules`` has columns ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and all subdomains
    if its path is a prefix of the URL's. The longest match applies; ties go to the longer host, then to block. If no
    rule matches, a URL is allowed unless its hostname contains one of ``blocked_words`` as a whole word.

    Rules and words are looked up in a Bloom filter cascade built over all keys of ``pages``, so results are exact. No
    broadcast exceeds ``max_filter_bytes``.

    A null URL, or one without ``://``, gets an empty host and path and is allowed. A null rule path is treated as empty;
    rules with a null host or verdict, or that can never match, are ignored. Duplicate pages and rules do not affect
    verdicts, and long URLs generate no extra keys. Existing columns with the same names are overwritten. Empty
    ``pages`` gives an empty result; with empty ``rules``, only ``blocked_words`` apply.
    """
    rules = _filter_valid_rules(rules)
    keys_col = temp_column_name("keys")
    words = create_literal_df(
        pages.sparkSession,
        [(_WORD + word.lower(),) for word in blocked_words],
        {"key": StringType()},
    )
    listed_keys = rules.select(concat("verdict", "host", "path").alias("key")).union(
        words
    )

    pages = pages.withColumns(
        {
            "host": extract_host(col(quoted(url_col))),
            "path": extract_path(col(quoted(url_col))),
        }
    )
    host_words = regexp_extract_all(extract_hostname(col("host")), lit(r"\p{L}+"), 0)
    word_keys = transform(host_words, lambda word: concat(lit(_WORD), word))
    candidate_keys = array_union(
        _candidate_rule_keys(rules, col("host"), col("path")), word_keys
    )
    pages = filter_listed_keys(
        pages.withColumn(keys_col, candidate_keys),
        keys_col,
        listed_keys,
        max_filter_bytes,
    )

    best_match = _longest_matching_rule(col(keys_col))
    blocked_word = _key_value(
        array_min(F.filter(keys_col, lambda key: _key_type(key) == _WORD))
    )
    verdict = coalesce(
        best_match["verdict"], when(blocked_word.isNull(), ALLOW).otherwise(BLOCK)
    )
    return pages.withColumns(
        {"rule": best_match["rule"], "blocked_word": blocked_word, "verdict": verdict}
    ).drop(keys_col)

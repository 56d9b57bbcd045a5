"""Bayesian language identification from a text and its metadata.

    posterior  ~  P(text | language) * P(declared | language) * P(suffix | language) * P(language | host)

For long texts, the text likelihood dominates. Short or ambiguous texts are resolved by the language declared in the
markup, the hostname's country suffix (TLD), and the other texts from the same host. The reliability of these signals is
estimated over the whole input. All vectors have "undetermined" at index 0, followed by one entry per known language.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    create_map,
    element_at,
    expr,
    get,
    greatest,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from farepick.functions.sql import array_expr, to_aliased_columns, text_literal
from farepick.llm.addresses import (
    extract_host,
    extract_hostname,
    extract_registered_domain,
)
from farepick.llm.html_extraction import extract_main_text
from farepick.llm.joins import lookup_join
from farepick.llm.language_profiles import UNDETERMINED, LanguageProfiles
from farepick.llm.tasks import (
    PACKED_PREFIX,
    apply_text_kernel,
    packed,
    share,
    unpack_columns,
)
from farepick.sources.workspace import materialize

# Country-specific TLDs, keyed by the language that most of their sites are written in.
COUNTRY_SUFFIXES = {
    "ar": "ae eg jo sa",
    "cs": "cz",
    "da": "dk",
    "de": "at de li",
    "el": "gr",
    "en": "au edu gov ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fi": "fi",
    "fr": "fr mc sn",
    "hu": "hu",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "by ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "zh": "cn tw",
}

_MARKUP_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]+)""",
)
_LANGUAGE_HINTS = ("declared", "suffix")
# Smoothing strength (the parent level's pseudo-count, in texts), and the prior reliability of a language hint.
_SMOOTHING, _USUAL_TRUST = 5.0, 0.9


def extract_declared_language(html: Column) -> Column:
    """Extract the language declared on a page's root element or in a meta tag, or null if there is none."""
    return coalesce(
        *(
            nullif(regexp_extract(html, pattern, 1), lit(""))
            for pattern in _MARKUP_LANGUAGE_PATTERNS
        )
    )


def _lookup_class_index(code: Column, class_indices: dict[str, int]) -> Column:
    index_map = create_map(
        *(lit(part) for entry in class_indices.items() for part in entry)
    )
    return try_element_at(index_map.cast("map<string, int>"), code)


def _add_text_evidence(df: DataFrame, profiles: Broadcast) -> DataFrame:
    def score_batch(texts: list[bytes]) -> Iterator[tuple]:
        log_likelihoods, n_letters = profiles.value.log_likelihoods(texts)
        log_likelihoods = np.pad(log_likelihoods, ((0, 0), (1, 0)))
        likelihoods = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        return zip(likelihoods / likelihoods.sum(axis=1, keepdims=True), n_letters)

    return apply_text_kernel(
        df, f"{PACKED_PREFIX}text", score_batch, "by_text array<double>, n_letters long"
    )


def _totals(n_classes: int, vector_col: str = "counts") -> list[Column]:
    """Build aggregates that sum the votes per class and how often each language hint was present and correct."""
    sums = {
        name: f"sum({name})"
        for hint in _LANGUAGE_HINTS
        for name in (f"n_{hint}", f"n_{hint}_right")
    }
    return to_aliased_columns(
        {
            "counts": array_expr(
                f"sum({vector_col}[{index}])" for index in range(n_classes)
            ),
            **sums,
        }
    )


def _aggregate_votes_by_host(evidence_df: DataFrame, n_classes: int) -> DataFrame:
    votes_df = evidence_df.filter("n_letters > 0")
    for hint in _LANGUAGE_HINTS:
        has_hint = col(hint).isNotNull().cast("long")
        p_correct = coalesce(get("by_text", hint), lit(0.0))
        votes_df = votes_df.withColumns(
            {f"n_{hint}": has_hint, f"n_{hint}_right": p_correct}
        )
    return votes_df.groupBy("host").agg(*_totals(n_classes, "by_text"))


def _smooth_counts(counts: Column, parent_counts: Column) -> Column:
    """Add ``_SMOOTHING`` pseudo-counts to ``counts``, distributed in proportion to ``parent_counts``."""
    return aggregate(
        parent_counts,
        lit(0.0),
        lambda acc, count: acc + count,
        lambda total: zip_with(
            counts,
            parent_counts,
            lambda count, parent: count + _SMOOTHING * parent / total,
        ),
    )


def _subtract_counts(counts: str, excluded_counts: str) -> Column:
    return zip_with(
        counts,
        excluded_counts,
        lambda count, excluded: greatest(count - excluded, lit(0.0)),
    )


def _compute_host_priors(
    hosts_df: DataFrame, corpus_counts: Column, n_classes: int
) -> DataFrame:
    """Return each host's counts and those of its domain's other hosts, the latter smoothed towards the corpus."""
    hosts_df = hosts_df.filter("host != ''").withColumn(
        "domain", extract_registered_domain(col("host"))
    )
    domains_df = (
        hosts_df.groupBy("domain")
        .agg(*_totals(n_classes))
        .select("domain", col("counts").alias("of_domain"))
    )
    hosts_df = lookup_join(hosts_df, materialize(domains_df), "domain")
    return hosts_df.select(
        "host",
        "counts",
        _smooth_counts(_subtract_counts("of_domain", "counts"), corpus_counts).alias(
            "above"
        ),
    )


def _predict_language(
    prior: Column, hint_reliability: dict[str, float], classes: Sequence[str]
) -> Column:
    """Return the most likely class and its posterior probability.

    Each hint is modeled as correct with probability ``hint_reliability[hint]``, and otherwise uniform over all classes.
    """

    def apply_likelihoods(weight: Column, index: Column) -> Column:
        for hint, reliability in hint_reliability.items():
            weight *= when(col(hint) == index, reliability).otherwise(0.0) + (
                1 - reliability
            ) / len(classes)
        return weight * get("by_text", index)

    def select_top_class(weights: Column) -> Column:
        position = array_position(weights, array_max(weights)).cast("int")
        confidence = array_max(weights) / aggregate(
            weights, lit(0.0), lambda acc, weight: acc + weight
        )
        return struct(
            element_at(lit(classes), position).alias("language"),
            confidence.alias("confidence"),
        )

    fallback = expr(
        f"array(struct({text_literal(UNDETERMINED)} AS language, 0D AS confidence))"
    )
    prediction = transform(array(transform(prior, apply_likelihoods)), select_top_class)
    return inline(when(col("n_letters") > 0, prediction).otherwise(fallback))


def identify_languages(
    df: DataFrame,
    profiles: LanguageProfiles,
    host: Column | None = None,
    declared: Column | None = None,
) -> DataFrame:
    """Add the most likely ``language`` of each ``text``, and its posterior probability as ``confidence``.

    ``host`` identifies a row's source, as a hostname or any other label, and ``declared`` is its declared language
    tag. The host prior is a leave-one-out estimate from the host's other texts, smoothed towards the domain's other
    hosts, which are in turn smoothed towards the whole input. The first pass aggregates counts by host, and the second
    applies the priors. Texts are shuffled only if the host table is too large to broadcast, and texts from the largest
    hosts are never shuffled.

    Texts that match no known language are labeled ``und``. Texts without letters, including null and empty ones, are
    labeled ``und`` with confidence 0. Null or empty hosts and null or unknown tags are ignored. Ties resolve to ``und``
    first and then alphabetically. Texts are never truncated, and duplicate rows are counted separately and get the
    same prediction. The new columns overwrite any of the same name, and empty input yields an empty DataFrame.
    """
    classes = [UNDETERMINED, *profiles.languages]
    broadcast_profiles = share(df.sparkSession, profiles)
    class_indices = {
        language: index for index, language in enumerate(profiles.languages, start=1)
    }
    suffix_indices = {
        suffix: index
        for code, index in class_indices.items()
        for suffix in COUNTRY_SUFFIXES.get(code, "").split()
    }
    host = lit("") if host is None else coalesce(host.cast("string"), lit(""))
    declared = (
        lit("") if declared is None else regexp_extract(lower(declared), "[a-z]+", 0)
    )
    packed_df = packed(
        df,
        host=host,
        declared=_lookup_class_index(declared, class_indices),
        suffix=_lookup_class_index(
            regexp_extract(host, r"\.([a-z]+)\z", 1), suffix_indices
        ),
    )

    hosts_df = materialize(
        _aggregate_votes_by_host(
            _add_text_evidence(packed_df, broadcast_profiles), len(classes)
        )
    )
    corpus_stats = hosts_df.agg(*_totals(len(classes))).fillna(0).first()
    corpus_counts = lit([(count or 0.0) + 1 for count in corpus_stats["counts"]])
    hint_reliability = {
        hint: (corpus_stats[f"n_{hint}_right"] + _SMOOTHING * _USUAL_TRUST)
        / (corpus_stats[f"n_{hint}"] + _SMOOTHING)
        for hint in _LANGUAGE_HINTS
    }

    packed_df = lookup_join(
        packed_df,
        materialize(_compute_host_priors(hosts_df, corpus_counts, len(classes))),
        "host",
    )
    prior = coalesce(
        _smooth_counts(_subtract_counts("counts", "by_text"), col("above")),
        corpus_counts,
    )
    predictions_df = _add_text_evidence(packed_df, broadcast_profiles).select(
        "*", _predict_language(prior, hint_reliability, classes)
    )
    return unpack_columns(predictions_df, "language", "confidence")


def identify_page_languages(
    pages_df: DataFrame, profiles: LanguageProfiles
) -> DataFrame:
    """Run ``identify_languages`` on web pages, using their main text, ``declared`` markup language and host.

    The ``html`` column is replaced by the extracted ``text``, which is materialized so that each page is parsed once.
    """
    articles_df = extract_main_text(
        pages_df.withColumn("declared", extract_declared_language(col("html")))
    ).drop("html")
    host = extract_hostname(extract_host(col("url")))
    return identify_languages(
        materialize(articles_df), profiles, host=host, declared=col("declared")
    )


def is_accepted_language(
    languages: Collection[str] | None = None, min_confidence: float = 0.8
) -> Column:
    """Check that a row's language is in ``languages`` (default: any known language) and meets ``min_confidence``."""
    is_allowed = (
        col("language") != UNDETERMINED
        if languages is None
        else col("language").isin(list(languages))
    )
    return is_allowed & (col("confidence") >= min_confidence)

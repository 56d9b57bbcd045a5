"""Extract the main article text from web pages using tag-path ratios.

An article's paragraphs share a few root-to-leaf tag paths with long, well-punctuated text, while menus and notices
spread short labels over other paths (Wu, Li, Hu and Wu, "Web news extraction via path ratios", 2013). Scoring paths
instead of individual blocks keeps a one-word paragraph together with its longer neighbours. No shuffle is required.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import prod, sqrt

from pyspark.sql import DataFrame

from farepick.llm.tag_paths import HEADINGS, Block, ParsedPage, TagPath
from farepick.llm.tasks import apply_text_kernel

# Tags, and keywords in class, id and role attributes, that identify the sections of a page.
_BOILERPLATE_TAGS = frozenset(["aside", "dialog", "footer", "form", "menu", "nav"])
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """alert aside banner breadcrumb breadcrumbs byline comment commentlist comments complementary consent contentinfo
    cookie cookies copyright dialog disclaimer discussion disqus feedback foot footer gdpr login masthead menu menubar
    meta modal nav navbar navigation newsletter notice pager pagination paywall popup recommended related replies reply
    respond responses share sharing side sidebar signup social subscribe tags toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset(["article", "entry", "post", "story"])
_MAIN_WORDS = frozenset(["content", "main"])
_PROSE_TAGS = HEADINGS | frozenset(
    """address blockquote caption dd details dl dt figcaption figure header hgroup li ol p pre summary table tbody td
    tfoot th thead tr ul""".split()
)
_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؛؟।]")

# Fraction of a score that propagates between a path and its parent.
_THROUGH_PROSE = 0.95
_WITHIN_ARTICLE = 0.85
_THROUGH_LAYOUT = 0.3
# Score multiplier for paths outside the section labelled as the article or main content.
_OUTSIDE_CONTENT_WEIGHT = 0.02
# Score multiplier outside the headline's section, applied for each of that section's first few prose blocks, since
# one or two may be just a byline. Short blocks count for less, and long ones for more.
_AWAY_FROM_HEADLINE, _CONVINCING_BLOCKS = 0.3, 4
_SHORT_BLOCK, _LONG_BLOCK = 60, 300


@dataclass(slots=True)
class _PathStats:
    """Aggregated text statistics for the blocks at one tag path."""

    n_blocks: int = 0
    n_plain: int = 0
    n_linked: int = 0
    n_marks: int = 0

    def n_prose_blocks(self) -> float:
        """Estimate the number of typical paragraphs in the non-link text."""
        return (
            min(self.n_blocks, self.n_plain / _SHORT_BLOCK)
            + self.n_plain // _LONG_BLOCK
        )

    def fused(self) -> float:
        """Return length times punctuation, each as the geometric mean of its total and its per-block average."""
        text_ratio = self.n_plain / self.n_blocks
        punctuation_ratio = self.n_marks / self.n_blocks
        return sqrt(
            self.n_plain * text_ratio * (1 + self.n_marks) * (1 + punctuation_ratio)
        )


def _aggregate_by_path(blocks: Sequence[Block]) -> dict[TagPath, _PathStats]:
    stats = {block.path: _PathStats() for block in blocks}
    for path, text, n_linked in blocks:
        stats[path].n_blocks += 1
        stats[path].n_plain += len(text) - n_linked
        stats[path].n_linked += n_linked
        stats[path].n_marks += len(_PUNCTUATION.findall(text))
    return stats


def _subtree_sums(
    paths: Sequence[TagPath], values: Mapping[TagPath, int]
) -> Counter[TagPath]:
    sums = Counter(values)
    for path in paths[:0:-1]:
        sums[path.parent] += sums[path]
    return sums


def _find_subtree_paths(
    paths: Sequence[TagPath], is_root: Callable[[TagPath], object]
) -> set[TagPath]:
    subtree_paths = set()
    for path in paths:
        if path.parent in subtree_paths or is_root(path):
            subtree_paths.add(path)
    return subtree_paths


def _is_article(path: TagPath) -> bool:
    return path.tag == "article" or bool(path.names & _ARTICLE_WORDS)


def _is_main(path: TagPath) -> bool:
    return path.tag == "main" or bool(path.names & _MAIN_WORDS) or _is_article(path)


def _find_boilerplate_paths(
    paths: Sequence[TagPath], stats: Mapping[TagPath, _PathStats]
) -> set[TagPath]:
    """Return the paths that the page's markup identifies as boilerplate."""
    prose_lengths = _subtree_sums(
        paths,
        {
            path: stat.n_plain
            for path, stat in stats.items()
            if path.tag not in HEADINGS
        },
    )
    main_counts = _subtree_sums(
        paths, {path: 1 for path in paths if path.tag == "main"}
    )
    h1_counts = _subtree_sums(paths, {path: 1 for path in stats if path.tag == "h1"})
    in_article = _find_subtree_paths(
        paths, lambda path: path.tag == "article" and h1_counts[path]
    )

    def is_boilerplate(path: TagPath) -> bool:
        wraps_article = main_counts[path] or (
            h1_counts[path] and 2 * prose_lengths[path] > prose_lengths[paths[0]]
        )
        is_comment = (
            path.tag == "article" and path.parent in in_article and not h1_counts[path]
        )
        return (
            bool(
                is_comment
                or path.tag in _BOILERPLATE_TAGS
                or path.names & _BOILERPLATE_WORDS
            )
            and not wraps_article
        )

    in_header = _find_subtree_paths(
        paths,
        lambda path: (path.tag == "header" or "header" in path.names)
        and not main_counts[path],
    )
    article_headings = (
        {path for path in _find_subtree_paths(paths, _is_main) if path.tag in HEADINGS}
        if in_header
        else set()
    )
    return _find_subtree_paths(paths, is_boilerplate) | (in_header - article_headings)


def _find_headline_section(
    headline: TagPath, paths: Sequence[TagPath], stats: Mapping[TagPath, _PathStats]
) -> set[TagPath]:
    """Return the paths in the smallest subtree that contains both the headline and some prose."""
    prose_lengths = _subtree_sums(
        paths,
        {
            path: stat.n_plain
            for path, stat in stats.items()
            if path.tag not in HEADINGS
        },
    )
    root = headline
    while root.parent and not prose_lengths[root]:
        root = root.parent
    return _find_subtree_paths(paths, lambda path: path is root)


def _smooth_scores(
    paths: Sequence[TagPath], scores: Mapping[TagPath, float], article: set[TagPath]
) -> dict[TagPath, float]:
    """Add the scores of all other paths to each path, decayed at every edge between them in the path tree."""
    headline_parents = {path.parent for path in paths if path.tag == "h1"}

    def downward_weight(path: TagPath) -> float:
        if path.tag in _PROSE_TAGS:
            return _THROUGH_PROSE
        is_article_section = path.tag == "section" and path.parent in headline_parents
        return (
            _WITHIN_ARTICLE
            if is_article_section or path.parent in article
            else _THROUGH_LAYOUT
        )

    def upward_weight(path: TagPath) -> float:
        return (
            _THROUGH_LAYOUT
            if path.tag == "td" and path.parent not in article
            else downward_weight(path)
        )

    smoothed = {path: scores.get(path, 0.0) for path in paths}
    for path in paths[:0:-1]:
        smoothed[path.parent] += upward_weight(path) * smoothed[path]
    for path in paths[1:]:
        smoothed[path] += downward_weight(path) * (
            smoothed[path.parent] - upward_weight(path) * smoothed[path]
        )
    return smoothed


def _score_paths(
    paths: Sequence[TagPath], stats: Mapping[TagPath, _PathStats]
) -> dict[TagPath, float]:
    """Score paths by their fused ratios, weight by location, and smooth. The headline gets its section's best score."""
    article = _find_subtree_paths(paths, _is_article)
    main = _find_subtree_paths(paths, _is_main)
    headlines = [path for path in stats if path.tag == "h1"]
    headline = max(
        headlines,
        key=lambda path: (path in article, path in main, stats[path].n_plain),
        default=None,
    )
    section = (
        _find_headline_section(headline, paths, stats).intersection(stats)
        if headline
        else set()
    )
    n_section_blocks = sum(
        stats[path].n_prose_blocks() for path in section if path.tag not in HEADINGS
    )

    regions = [
        (region, _OUTSIDE_CONTENT_WEIGHT)
        for region in (article, main)
        if not region.isdisjoint(stats)
    ]
    regions.append(
        (section, _AWAY_FROM_HEADLINE ** min(n_section_blocks, _CONVINCING_BLOCKS))
    )
    weights = {
        path: prod(penalty for region, penalty in regions if path not in region)
        for path in stats
    }
    smoothed = _smooth_scores(
        paths,
        {path: stat.fused() * weights[path] for path, stat in stats.items()},
        article,
    )
    if headline:
        smoothed[headline] = max(map(smoothed.get, section))
    return {path: smoothed[path] for path in stats}


def _is_navigation(block: Block, path_stats: _PathStats) -> bool:
    """Return whether both a non-heading block and its path as a whole are mostly link text."""
    is_mostly_links = 3 * block.n_linked > 2 * len(block.text)
    return (
        is_mostly_links
        and path_stats.n_linked > 2 * path_stats.n_plain
        and block.path.tag not in HEADINGS
    )


def extract_page_text(markup: str, threshold: float = 0.5) -> str:
    """Return the text blocks whose tag paths score at least ``threshold`` times the page's best score, one per line."""
    page = ParsedPage(markup, unwanted=_ADVERT_WORDS)
    stats = _aggregate_by_path(page.blocks)
    boilerplate = _find_boilerplate_paths(page.paths, stats)
    scores = _score_paths(
        page.paths,
        {path: stat for path, stat in stats.items() if path not in boilerplate},
    )
    min_score = threshold * max(scores.values(), default=0.0)
    content_blocks = (
        block
        for block in page.blocks
        if block.path in scores and scores[block.path] >= min_score
    )
    return "\n".join(
        block.text
        for block in content_blocks
        if not _is_navigation(block, stats[block.path])
    )


def extract_main_text(
    pages: DataFrame, html_col: str = "html", threshold: float = 0.5
) -> DataFrame:
    """Add a ``text`` column with each page's article, excluding menus, notices, ads, forms, scripts and comments.

    Text length and punctuation are aggregated per tag path, combined into one score, and smoothed over neighbouring
    paths, which boosts headings, lists and tables next to paragraphs. Paths that reach ``threshold`` times the best
    score count as content, unless they are mostly links or labelled as boilerplate. Their blocks are joined with
    newlines in page order, with character references decoded and whitespace collapsed.

    Null, empty and boilerplate-only pages produce an empty string. Malformed HTML is parsed on a best-effort basis in
    linear time. Paths with tied scores are selected together, and duplicate rows get the same text. An existing
    ``text`` column is overwritten, and empty input produces empty output.
    """

    def extract_batch(batch: list[bytes]) -> list[tuple[str]]:
        return [
            (extract_page_text(markup.decode("utf-8-sig", "replace"), threshold),)
            for markup in batch
        ]

    return apply_text_kernel(pages, html_col, extract_batch, "text string")

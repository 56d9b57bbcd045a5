"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

from __future__ import annotations

from farepick.llm.queries import URL_RULES
from farepick.llm.url_filter import BLOCKED_HOST_WORDS

EXACT_DUPLICATES_SQL = r"""
    SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
           row_number() OVER (PARTITION BY plain ORDER BY doc_id) = 1 AS kept, sha256(plain) AS text_sha256
    FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain FROM documents)
    WINDOW equal AS (PARTITION BY plain)
"""

URL_VERDICTS_SQL = rf"""
    WITH rules (host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
    parts AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
        FROM pages),
    judged AS (
        SELECT *,
               (SELECT arg_max(rules, length(rules.host || rules.path)) FROM rules
                WHERE ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)) AS best,
               list_min(list_intersect(regexp_extract_all(split_part(host, '@', -1), '\pL+'),
                                       {list(BLOCKED_HOST_WORDS)})) AS blocked_word
        FROM parts)
    SELECT page_id, host, path, best.host || best.path AS rule,
           coalesce(best.verdict, if(blocked_word IS NULL, 'allow', 'block')) AS verdict, blocked_word
    FROM judged
"""

"""DuckDB reference SQL for the ``vocabulary`` queries."""

from farepick.schema import CATEGORICAL_COLUMNS, LABELLED_OFFERS_SCHEMA, STRING


def categories_sql(offers: str) -> str:
    """Build SQL that unpivots to one row per offer and categorical column; ``category`` is null if missing."""
    struct_exprs = []
    for name in CATEGORICAL_COLUMNS:
        sentinel = (
            "'missing'" if LABELLED_OFFERS_SCHEMA[name].dataType == STRING else "-1"
        )
        struct_exprs.append(
            f"struct_pack(column_name := '{name}', category := nullif({name}, {sentinel})::VARCHAR)"
        )
    return f"SELECT Id, unnest([{', '.join(struct_exprs)}], recursive := true) FROM {offers}"


def vocabulary_sql(offers: str) -> str:
    """Build SQL that fits a vocabulary on a table of raw offers."""
    return f"""
    SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code
    FROM (SELECT DISTINCT column_name, category FROM ({categories_sql(offers)}) WHERE category IS NOT NULL)
    """


def category_codes_sql(offers: str, vocabulary: str) -> str:
    """Build SQL that selects ``Id`` and the encoded categorical columns from a table of raw offers."""
    code_exprs = (
        f"coalesce(max(code) FILTER (column_name = '{name}'), -1) AS {name}"
        for name in CATEGORICAL_COLUMNS
    )
    return f"""
    SELECT Id, {", ".join(code_exprs)}
    FROM ({categories_sql(offers)}) LEFT JOIN {vocabulary} USING (column_name, category) GROUP BY Id
    """


FIT_VOCABULARY = vocabulary_sql("train_offers")
APPLY_VOCABULARY = category_codes_sql("test_offers", "category_codes")

UNSEEN_VALUE_REPORT = f"""
SELECT column_name,
       count(code) AS n_known,
       count(*) FILTER (category IS NULL) AS n_missing,
       count(unseen) AS n_unseen,
       count(DISTINCT unseen) AS n_unseen_values,
       first(unseen ORDER BY frequency DESC, unseen) FILTER (unseen IS NOT NULL) AS top_unseen
FROM (
    SELECT *, CASE WHEN code IS NULL THEN category END AS unseen,
           count(*) OVER (PARTITION BY column_name, category) AS frequency
    FROM ({categories_sql("test_offers")}) LEFT JOIN category_codes USING (column_name, category))
GROUP BY column_name
"""

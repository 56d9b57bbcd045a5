"""DuckDB reference SQL for the ``offers`` queries."""

from farepick.schema import (
    DOUBLE,
    LABELLED_OFFERS_SCHEMA,
    LONG,
    SEGMENT_ATTRIBUTES,
    STRING,
    segment_columns,
)

_COLUMNS = LABELLED_OFFERS_SCHEMA.names
_NUMERIC_COLUMNS = [
    field.name for field in LABELLED_OFFERS_SCHEMA if field.dataType in (LONG, DOUBLE)
]
_STRING_COLUMNS = [
    field.name for field in LABELLED_OFFERS_SCHEMA if field.dataType == STRING
]

# SELECT list for offers, with segment columns packed into one list per attribute.
PACKED_OFFER_COLUMNS = ", ".join(
    [
        *(name for name in _COLUMNS if "_segments" not in name),
        *(
            f"[{', '.join(segment_columns(name))}] AS segments_{name}"
            for name in SEGMENT_ATTRIBUTES
        ),
    ]
)

LOAD_OFFERS = f"""
SELECT 'train' AS source, {PACKED_OFFER_COLUMNS} FROM train_offers
UNION ALL
SELECT 'test' AS source, {PACKED_OFFER_COLUMNS} FROM (SELECT *, 0::BIGINT AS selected FROM test_offers)
"""

_SENTINEL_FILL_EXPRS = [f"coalesce({name}, -1) AS {name}" for name in _NUMERIC_COLUMNS]
_SENTINEL_FILL_EXPRS += [
    f"coalesce({name}, 'missing') AS {name}" for name in _STRING_COLUMNS
]
FILL_SENTINELS = f"SELECT {PACKED_OFFER_COLUMNS} FROM (SELECT * REPLACE ({', '.join(_SENTINEL_FILL_EXPRS)}) FROM train_offers)"

AUDIT_SEARCHES = f"""
SELECT *, n_booked = 1 AND NOT missing_context AND NOT mixed_context AS is_sound
FROM (
    SELECT ranker_id,
           count(*) AS n_offers,
           count(*) FILTER (selected = 1) AS n_booked,
           count(*) - count(DISTINCT row({", ".join(name for name in _COLUMNS if name not in ("Id", "selected"))}))
               AS n_repeats,
           bool_or(profileId IS NULL OR companyID IS NULL OR requestDate IS NULL) AS missing_context,
           count(DISTINCT row(profileId, companyID, requestDate)) > 1 AS mixed_context
    FROM train_offers GROUP BY ranker_id)
"""

_COLUMN_STATS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) FILTER ({name} IS NULL) AS n_null,
               count(DISTINCT {name}) <= 1 AS is_constant FROM train_offers"""
    for name in _COLUMNS
)
COLUMN_PROFILE = f"""
SELECT column_name, n_rows, n_null, n_null / nullif(n_rows, 0) AS null_share, is_constant,
       is_constant OR n_null * 10 > n_rows * 9 AS is_uninformative
FROM ({_COLUMN_STATS})
"""

_MISSING_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) FILTER (coalesce({name}, -1) = -1) AS n_missing,
               count(*) // 200 AS target FROM train_offers"""
    for name in _NUMERIC_COLUMNS
    if name not in ("Id", "selected", "profileId")
)
MISSING_PROFILE = (
    f"SELECT *, greatest(target - n_missing, 0) AS shortfall FROM ({_MISSING_COUNTS})"
)

HOLDOUT_SPLIT = """
SELECT Id, ranker_id, row_no,
       CASE WHEN min(row_no) OVER (PARTITION BY ranker_id) < count(*) OVER () * 4 // 5 THEN 'train' ELSE 'valid' END
           AS side
FROM (SELECT Id, ranker_id, row_number() OVER (ORDER BY Id) - 1 AS row_no FROM train_offers)
"""

HOLDOUT_SPLIT_BY_ROW = """
SELECT Id, ranker_id, row_no, CASE WHEN row_no < count(*) OVER () * 4 // 5 THEN 'train' ELSE 'valid' END AS side
FROM (SELECT Id, ranker_id, row_number() OVER (ORDER BY Id) - 1 AS row_no FROM train_offers)
"""

MIN_GROUP_SIZE = """
SELECT Id, ranker_id, selected, count(*) OVER (PARTITION BY ranker_id) AS group_size
FROM train_offers QUALIFY group_size > 10
"""

GROUP_SIZES = """
SELECT ranker_id, group_size, ln(1 + group_size) AS group_size_log,
       (sum(group_size) OVER (ORDER BY ranker_id) - group_size)::BIGINT AS group_start
FROM (SELECT ranker_id, count(*) AS group_size FROM train_offers GROUP BY ranker_id)
"""

"""DuckDB reference SQL for the profiling and cleaning queries."""

from affinery.queries.inputs_sql import (
    AUDIT_COUNTERS,
    GENRE_BASKETS,
    GENRE_PAIRS,
    SENTINELS,
    TITLE_PAIRS,
    normalized_rows_sql,
    valid_rows_sql,
)

PROFILE_TABLE_SQL = """
    SELECT count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE watch_log))::INTEGER AS n_cols
    FROM watch_log"""

AUDIT_INVALID_ROWS_SQL = (
    f"SELECT {AUDIT_COUNTERS} FROM {normalized_rows_sql('watch_log')}"
)

NORMALIZE_KEYS_SQL = (
    f"SELECT play_id, entity_id, item FROM {normalized_rows_sql('watch_log')}"
)

FILTER_VALID_ROWS_SQL = (
    f"SELECT play_id, entity_id, item, played_at FROM {valid_rows_sql('watch_log')}"
)

QUARANTINE_INVALID_ROWS_SQL = f"""
    SELECT play_id, hash_watcher_id, category_name,
           CASE WHEN entity_id IS NULL THEN 'null_id'
                WHEN entity_id = '' THEN 'empty_id'
                WHEN item IS NULL THEN 'null_category'
                WHEN item IN {SENTINELS} THEN 'sentinel'
                WHEN NOT regexp_matches(item, '^[a-z]') THEN 'not_letter'
                WHEN length(item) < 3 THEN 'too_short' END AS reason
    FROM {normalized_rows_sql("watch_log")} WHERE reason IS NOT NULL"""

FILL_MISSING_ATTRIBUTES_SQL = """
    SELECT play_id, category_name, coalesce(platform, 'Unknown') AS platform,
           coalesce(operating_system, 'Unknown') AS operating_system
    FROM watch_deliveries"""

DEDUPE_PAIRS_SQL = f"WITH {GENRE_PAIRS} SELECT * FROM pairs"

ITEM_FREQUENCY_SQL = f"""
    WITH {GENRE_PAIRS} SELECT item, count(*) AS n_entities FROM pairs GROUP BY item"""

PRUNE_RARE_ITEMS_SQL = f"WITH {GENRE_BASKETS} SELECT * FROM common"

ENTITY_ITEM_COUNTS_SQL = f"WITH {GENRE_BASKETS} SELECT * FROM activity"

ACTIVITY_CUTOFF_SQL = f"""
    WITH {GENRE_BASKETS} SELECT (SELECT count(*) FROM activity) AS n_entities, cutoff FROM cutoff"""

FIND_OUTLIER_ENTITIES_SQL = f"""
    WITH {GENRE_BASKETS}
    SELECT * FROM (SELECT *, (SELECT cutoff FROM cutoff) AS cutoff FROM activity)
    WHERE n_items > cutoff"""

DROP_OUTLIER_ENTITIES_SQL = f"WITH {GENRE_BASKETS} SELECT * FROM clean"

CLEAN_WATCH_LOG_SQL = f"""
    WITH {GENRE_BASKETS},
    filled AS (
        SELECT entity_id, item, coalesce(platform, 'Unknown') AS platform,
               coalesce(os, 'Unknown') AS os
        FROM {valid_rows_sql("watch_log")} SEMI JOIN clean USING (entity_id, item))
    SELECT * FROM filled
    QUALIFY row_number() OVER (PARTITION BY entity_id, item ORDER BY platform, os) = 1"""

CLEANING_REPORT_SQL = f"""
    WITH {GENRE_BASKETS}
    SELECT *, n_rows_after / nullif(n_rows_before, 0) AS retained_fraction FROM (
        SELECT (SELECT count(DISTINCT item) FROM pairs) AS n_items_before,
               (SELECT count(DISTINCT item) FROM common) AS n_items_after,
               cutoff,
               (SELECT count(*) FROM activity WHERE n_items > cutoff) AS n_outliers,
               (SELECT count(*) FROM watch_log) AS n_rows_before,
               (SELECT count(*) FROM clean) AS n_rows_after
        FROM cutoff)"""

PRUNE_UNTIL_STABLE_SQL = f"""
    WITH RECURSIVE {TITLE_PAIRS},
    passes(entity_id, item, is_stable) AS (
        SELECT entity_id, item, false FROM pairs
        UNION ALL
        SELECT entity_id, item, bool_and(stays) OVER () FROM (
            SELECT *, count(*) OVER (PARTITION BY item) >= 50
                      AND count(*) OVER (PARTITION BY entity_id) >= 2 AS stays
            FROM passes WHERE NOT is_stable)
        QUALIFY stays)
    SELECT entity_id, item AS content_id FROM passes WHERE is_stable"""

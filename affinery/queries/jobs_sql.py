"""DuckDB reference SQL for the CSV ingestion, end-to-end job and table maintenance queries."""

from affinery.queries.evaluation_sql import MEETS_THRESHOLDS, SUGGESTIONS_CTE, scores
from affinery.queries.inputs_sql import (
    CSV_RECORDS,
    GENRE_PAIRS,
    GENRE_RULES,
    PRUNING,
    QUALITY_RULES,
    RULE_COLUMNS,
    SPLIT,
    mining_ctes,
    valid_rows_sql,
)
from affinery.queries.mining_sql import FALLBACK_ATTEMPTS

INTEGER_PATTERN = "'^[+-]?[0-9]+$'"
TIME_FORMAT = "'%Y-%m-%d %H:%M:%S'"

INGEST_WATCH_CSV_SQL = f"""
    WITH {CSV_RECORDS}
    SELECT * REPLACE (
        CASE WHEN play_id ~ {INTEGER_PATTERN} THEN try_cast(play_id AS BIGINT) END AS play_id,
        try_strptime(played_at, {TIME_FORMAT}) AS played_at,
        CASE WHEN watch_seconds ~ {INTEGER_PATTERN} THEN try_cast(watch_seconds AS INTEGER) END
            AS watch_seconds,
        try_cast(playback_speed AS DOUBLE) AS playback_speed,
        CASE lower(autoplay) WHEN 'true' THEN true WHEN 'false' THEN false END AS autoplay,
        CASE lower(is_premium) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_premium)
    FROM records"""

INFER_CSV_SCHEMA_SQL = f"""
    WITH {CSV_RECORDS},
    cells AS (
        SELECT line_no, generate_subscripts(fields, 1)::INTEGER AS position, unnest(fields) AS cell
        FROM lines),
    header AS (SELECT DISTINCT position, cell AS column_name FROM cells WHERE line_no = 1),
    fitting AS (
        SELECT position, CASE
            WHEN bool_and(cell ~ {INTEGER_PATTERN} AND try_cast(cell AS INTEGER) NOTNULL) THEN 'int'
            WHEN bool_and(cell ~ {INTEGER_PATTERN} AND try_cast(cell AS BIGINT) NOTNULL) THEN 'bigint'
            WHEN bool_and(try_cast(cell AS DOUBLE) NOTNULL) THEN 'double'
            WHEN bool_and(try_strptime(cell, {TIME_FORMAT}) NOTNULL) THEN 'timestamp'
            WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean' END AS fits
        FROM cells WHERE line_no > 1 AND cell IS NOT NULL GROUP BY position)
    SELECT position, column_name, coalesce(fits, 'string') AS type_name, true AS nullable
    FROM header LEFT JOIN fitting USING (position)"""

# Remaining CTEs and final SELECT of the job summary query. Requires a preceding `pairs` CTE.
SUMMARY_OF_PAIRS = f"""
    {PRUNING}, {SPLIT}, {mining_ctes("training", support=0.0001, confidence=0.05)},
    {FALLBACK_ATTEMPTS}, {SUGGESTIONS_CTE}
    SELECT (SELECT count(DISTINCT entity_id) FROM clean) AS n_baskets_built,
           (SELECT count(*) FROM baskets) AS n_baskets,
           (SELECT avg(len(items)) FROM baskets) AS mean_size,
           (SELECT count(*) FROM training) AS n_train, (SELECT count(*) FROM test) AS n_test,
           n_itemsets, n_rules,
           (SELECT count(*) FROM {QUALITY_RULES} WHERE {MEETS_THRESHOLDS}) AS n_quality_rules,
           {scores(MEETS_THRESHOLDS)}, min_support, min_confidence
    FROM attempts WHERE is_final"""

GENRE_AFFINITY_JOB_SQL = f"""
    WITH RECURSIVE {CSV_RECORDS},
    pairs AS (SELECT DISTINCT entity_id, item FROM {valid_rows_sql("records")}), {SUMMARY_OF_PAIRS}"""

RUN_SUMMARY_SQL = f"WITH RECURSIVE {GENRE_PAIRS}, {SUMMARY_OF_PAIRS}"

PUBLISH_RULE_MODEL_SQL = (
    f"WITH RECURSIVE {GENRE_RULES} SELECT {RULE_COLUMNS} FROM rules"
)

MERGE_DELIVERIES_INTO_BASKETS_SQL = f"""
    WITH {GENRE_PAIRS},
    origins AS (
        SELECT entity_id, item, NULL::INTEGER AS batch_no FROM pairs
        UNION ALL
        SELECT entity_id, item, min(batch_no)
        FROM {valid_rows_sql("watch_deliveries")} ANTI JOIN pairs USING (entity_id, item) GROUP BY ALL)
    SELECT entity_id, list_sort(list(item)) AS items, count(batch_no)::INTEGER AS n_added,
           max(batch_no) AS last_changed_batch,
           CASE count(batch_no) WHEN count(*) THEN 'inserted' WHEN 0 THEN 'unchanged'
                                ELSE 'updated' END AS status
    FROM origins GROUP BY entity_id"""

REFRESH_RULES_AFTER_DELIVERIES_SQL = f"""
    WITH earlier AS (WITH RECURSIVE {GENRE_RULES} SELECT * FROM {QUALITY_RULES}),
    later AS (
        WITH RECURSIVE pairs AS (
            SELECT DISTINCT * FROM (
                SELECT entity_id, item FROM {valid_rows_sql("watch_log")}
                UNION ALL SELECT entity_id, item FROM {valid_rows_sql("watch_deliveries")})),
        {PRUNING}, {mining_ctes("baskets")}
        SELECT * FROM {QUALITY_RULES})
    SELECT antecedent, consequent,
           CASE WHEN earlier.lift IS NULL THEN 'added' WHEN later.lift IS NULL THEN 'dropped'
                ELSE 'kept' END AS status,
           earlier.support_count AS count_before, later.support_count AS count_after,
           earlier.lift AS lift_before, later.lift AS lift_after
    FROM earlier FULL JOIN later USING (antecedent, consequent)"""

FORGET_VIEWERS_SQL = f"""
    WITH RECURSIVE listed AS (SELECT trim(hash_watcher_id, ' ') AS entity_id FROM erasure_requests),
    pairs AS (
        SELECT DISTINCT entity_id, item
        FROM {valid_rows_sql("watch_log")} ANTI JOIN listed USING (entity_id)),
    {PRUNING}, {mining_ctes("baskets")}
    SELECT {RULE_COLUMNS}, (SELECT count(*) FROM pairs) AS n_pairs_left,
           (SELECT count(DISTINCT entity_id) FROM pairs) AS n_baskets_left
    FROM rules"""

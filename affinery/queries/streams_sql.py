"""DuckDB reference SQL for the streaming query results after all input is processed."""

from affinery.queries.inputs_sql import (
    AUDIT_COUNTERS,
    CSV_RECORDS,
    GENRE_RULES,
    QUALITY_RULES,
    REQUESTS,
    RULE_COLUMNS,
    normalized_rows_sql,
    suggested,
    valid_rows_sql,
)

STREAM_CSV_PAIRS_SQL = f"WITH {CSV_RECORDS} SELECT DISTINCT entity_id, item FROM {valid_rows_sql('records')}"

STREAM_AUDIT_BY_BATCH_SQL = f"""
    SELECT batch_no, count(*) AS n_rows, {AUDIT_COUNTERS}
    FROM {normalized_rows_sql("watch_deliveries")} GROUP BY batch_no"""

STREAM_DAILY_ITEM_AUDIENCE_SQL = f"""
    SELECT played_at::DATE AS play_date, item, count(DISTINCT entity_id) AS n_entities
    FROM {valid_rows_sql("watch_log")} WHERE played_at IS NOT NULL GROUP BY ALL"""

STREAM_BASKETS_SQL = f"""
    SELECT entity_id, list_sort(list(DISTINCT item)) AS items, count(*) AS n_rows,
           max(played_at) AS last_played_at
    FROM {valid_rows_sql("watch_log")} GROUP BY entity_id"""

STREAM_RULE_REFRESH_SQL = (
    f"WITH RECURSIVE {GENRE_RULES} SELECT {RULE_COLUMNS} FROM {QUALITY_RULES}"
)

STREAM_RECOMMEND_REQUESTS_SQL = f"""
    WITH RECURSIVE {GENRE_RULES}, {REQUESTS}
    SELECT request_id, item AS suggestion, confidence
    FROM requests LEFT JOIN {suggested("requests")} USING (request_id)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY confidence DESC, item) = 1"""

STREAM_SUGGESTION_UPTAKE_SQL = f"""
    WITH RECURSIVE {GENRE_RULES}, {REQUESTS},
    asked AS (
        SELECT DISTINCT request_id, trim(hash_watcher_id, ' ') AS entity_id, requested_at
        FROM basket_requests WHERE entity_id <> '' AND requested_at IS NOT NULL),
    offers AS (SELECT DISTINCT request_id, item FROM {suggested("requests")})
    SELECT request_id, a.entity_id, count(DISTINCT o.item)::INTEGER AS n_suggested,
           list_sort(list_distinct(list(p.item))) AS taken
    FROM asked a LEFT JOIN offers o USING (request_id)
    LEFT JOIN {valid_rows_sql("watch_deliveries")} p ON p.entity_id = a.entity_id AND p.item = o.item
         AND played_at > requested_at AND played_at <= requested_at + INTERVAL 168 HOURS
    GROUP BY ALL"""

"""DuckDB reference SQL for the basket queries."""

from affinery.queries.inputs_sql import GENRE_BASKETS, REQUESTS, SPLIT

BUILD_BASKETS_SQL = f"""
    WITH {GENRE_BASKETS} SELECT entity_id, list_sort(list(item)) AS items FROM clean GROUP BY ALL"""

FIND_DOMINANT_ITEMS_SQL = f"WITH {GENRE_BASKETS} SELECT * FROM dominant"

REMOVE_DOMINANT_ITEMS_SQL = f"""
    WITH {GENRE_BASKETS}
    SELECT entity_id, coalesce(list_sort(list(item) FILTER (share IS NULL)), []) AS items
    FROM clean LEFT JOIN dominant USING (item) GROUP BY entity_id"""

PREPARE_BASKETS_SQL = f"WITH {GENRE_BASKETS} SELECT * FROM baskets"

BASKET_STATS_SQL = f"""
    WITH {GENRE_BASKETS}
    SELECT n_built, n_kept, n_built - n_kept AS n_removed, mean_size FROM (
        SELECT (SELECT count(DISTINCT entity_id) FROM clean) AS n_built,
               count(*) AS n_kept, avg(len(items)) AS mean_size
        FROM baskets)"""

SPLIT_BASKETS_SQL = f"""
    WITH {GENRE_BASKETS}, {SPLIT}
    SELECT entity_id, items, bucket < 8000 AS is_train FROM bucketed"""

FILTER_MIN_BASKET_SIZE_SQL = (
    f"WITH {REQUESTS} SELECT * FROM requests WHERE len(items) >= 2"
)

REMOVE_BLOCKED_ITEMS_SQL = f"""
    WITH {REQUESTS},
    blocked AS (SELECT lower(trim(category_name, ' ')) AS item FROM blocked_categories)
    SELECT request_id, list_sort(list(item)) AS items, (n_sent - count(*))::INTEGER AS n_removed
    FROM (SELECT request_id, len(items) AS n_sent, unnest(items) AS item FROM requests)
    ANTI JOIN blocked USING (item)
    GROUP BY request_id, n_sent HAVING count(*) >= 2"""

LEAVE_ONE_OUT_SQL = f"""
    WITH {REQUESTS}
    SELECT request_id, r.items[:-2] AS items, r.items[-1] AS held_out FROM requests r"""

"""DuckDB reference SQL for the recommendation queries."""

from affinery.queries.inputs_sql import (
    CURATED,
    GENRE_RULES,
    PRUNING,
    QUALITY_RULES,
    REQUESTS,
    TITLE_PAIRS,
    UNPRUNED_BASKETS,
    mining_ctes,
    suggested,
)

PREDICTION = "list_sort(list_distinct(list(item))) AS prediction"
RANK = "row_number() OVER (PARTITION BY entity_id ORDER BY confidence DESC, item)::INTEGER AS rank"

RECOMMEND_FOR_VIEWERS_SQL = f"""
    WITH RECURSIVE {GENRE_RULES}
    SELECT entity_id, b.items, {PREDICTION}
    FROM baskets b LEFT JOIN {suggested("baskets", QUALITY_RULES)} USING (entity_id) GROUP BY ALL"""

RECOMMEND_FOR_REQUESTS_SQL = f"""
    WITH RECURSIVE {GENRE_RULES}, {REQUESTS}
    SELECT request_id, {PREDICTION}
    FROM requests LEFT JOIN {suggested("requests")} USING (request_id) GROUP BY ALL"""

RECOMMEND_FROM_RULE_TABLE_SQL = f"""
    WITH {CURATED}, {REQUESTS}
    SELECT request_id, {PREDICTION}
    FROM requests LEFT JOIN {suggested("requests", "curated")} USING (request_id) GROUP BY ALL"""

RANKED_RECOMMENDATIONS_SQL = f"""
    WITH RECURSIVE {GENRE_RULES},
    strongest AS (
        SELECT * FROM {suggested(UNPRUNED_BASKETS, QUALITY_RULES)}
        QUALIFY row_number() OVER (
            PARTITION BY entity_id, item ORDER BY confidence DESC, antecedent DESC) = 1)
    SELECT entity_id, {RANK}, item, confidence, antecedent FROM strongest QUALIFY rank <= 3"""

TITLE_RECOMMENDATIONS_SQL = f"""
    WITH RECURSIVE {TITLE_PAIRS}, {PRUNING}, {mining_ctes("baskets")},
    strongest AS (
        SELECT entity_id, item, max(confidence) AS confidence
        FROM {suggested(UNPRUNED_BASKETS)} GROUP BY ALL)
    SELECT entity_id, {RANK}, item AS content_id, confidence FROM strongest QUALIFY rank <= 5"""

RECOMMENDATION_REACH_SQL = f"""
    WITH RECURSIVE {GENRE_RULES},
    offers AS {suggested("baskets", QUALITY_RULES)},
    held AS (
        SELECT item, count(*) AS n_holders
        FROM (SELECT unnest(items) AS item FROM baskets) GROUP BY item)
    SELECT *, (SELECT count(*) FROM {QUALITY_RULES} WHERE consequent[1] = held.item) AS n_rules,
           (SELECT count(DISTINCT entity_id) FROM offers WHERE item = held.item) AS n_suggested
    FROM held"""

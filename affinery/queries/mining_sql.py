"""DuckDB reference SQL for the frequent itemset and association rule queries."""

from affinery.queries.inputs_sql import (
    CURATED,
    GENRE_BASKETS,
    GENRE_PAIRS,
    GENRE_RULES,
    IS_QUALITY,
    OUTLIERS,
    PRUNING,
    QUALITY_RULES,
    RULE_COLUMNS,
    SPLIT,
    TITLE_PAIRS,
    TRAINING_RULES,
    UNPRUNED_BASKETS,
    normalized_rows_sql,
    mining_ctes,
    valid_rows_sql,
)

RULE_RANK_ORDER = "round(lift, 9) DESC, confidence DESC, support_count DESC"

# Defines the `attempts` CTE, with one row per fallback attempt. Expects `itemsets` and `rules`
# to be mined at the lowest fallback thresholds.
FALLBACK_ATTEMPTS = """
    ladder AS (
        SELECT attempt, min_support::DOUBLE AS min_support, min_confidence::DOUBLE AS min_confidence
        FROM (VALUES (1, 0.001, 0.1), (2, 0.0005, 0.05), (3, 0.0001, 0.05))
            steps(attempt, min_support, min_confidence)),
    tried AS (
        SELECT *, (SELECT count(*) FROM itemsets WHERE freq / n >= min_support) AS n_itemsets,
               (SELECT count(*) FROM rules
                WHERE support >= min_support AND confidence >= min_confidence) AS n_rules
        FROM ladder),
    attempts AS (
        SELECT *, attempt = max(attempt) OVER () AS is_final FROM tried
        WHERE attempt <= (SELECT coalesce(min(attempt), 3) FROM tried WHERE n_rules > 0))"""

FREQUENT_ITEMSETS_SQL = (
    f"WITH RECURSIVE {TRAINING_RULES} SELECT items, freq FROM itemsets"
)

MAXIMAL_ITEMSETS_SQL = f"""
    WITH RECURSIVE {GENRE_RULES}
    SELECT items, freq FROM itemsets s WHERE NOT EXISTS (
        SELECT 1 FROM itemsets larger
        WHERE len(larger.items) > len(s.items) AND list_has_all(larger.items, s.items))"""

ASSOCIATION_RULES_SQL = (
    f"WITH RECURSIVE {TRAINING_RULES} SELECT {RULE_COLUMNS} FROM rules"
)

MLLIB_ASSOCIATION_RULES_SQL = ASSOCIATION_RULES_SQL

FILTER_QUALITY_RULES_SQL = f"{ASSOCIATION_RULES_SQL} WHERE {IS_QUALITY}"

TOP_RULES_SQL = f"""
    {FILTER_QUALITY_RULES_SQL} ORDER BY {RULE_RANK_ORDER}, antecedent, consequent LIMIT 10"""

BEST_RULE_SQL = f"""
    {FILTER_QUALITY_RULES_SQL} ORDER BY {RULE_RANK_ORDER}, antecedent, consequent LIMIT 1"""

TOP_GENRE_RULES_SQL = f"""
    WITH RECURSIVE {TRAINING_RULES},
    readable AS (
        SELECT array_to_string(antecedent, ', ') AS if_items, consequent[1] AS then_items,
               confidence, lift, support_count
        FROM {QUALITY_RULES})
    SELECT row_number() OVER (ORDER BY {RULE_RANK_ORDER}, if_items, then_items)::INTEGER AS rank, *
    FROM readable QUALIFY rank <= 10"""

FORMAT_RECOMMENDATIONS_SQL = f"""
    SELECT * REPLACE (confidence::VARCHAR::DECIMAL(18, 4)::VARCHAR AS confidence,
                      lift::VARCHAR::DECIMAL(18, 4)::VARCHAR AS lift)
    FROM ({TOP_GENRE_RULES_SQL})"""

NON_REDUNDANT_RULES_SQL = f"""
    WITH RECURSIVE {GENRE_RULES}
    SELECT {RULE_COLUMNS} FROM {QUALITY_RULES} r WHERE NOT EXISTS (
        SELECT 1 FROM {QUALITY_RULES} simpler
        WHERE simpler.consequent = r.consequent AND simpler.confidence >= r.confidence
          AND len(simpler.antecedent) < len(r.antecedent)
          AND list_has_all(r.antecedent, simpler.antecedent))"""

RULE_SIGNIFICANCE_SQL = f"""
    WITH RECURSIVE {GENRE_RULES},
    weighed AS (
        SELECT r.*, c.freq / c.n AS base_rate, a.freq * (
            confidence * ln(confidence / base_rate) + CASE WHEN confidence = 1 THEN 0
            ELSE (1 - confidence) * ln((1 - confidence) / (1 - base_rate)) END) AS divergence
        FROM {QUALITY_RULES} r
        JOIN itemsets a ON a.items = antecedent JOIN itemsets c ON c.items = consequent)
    SELECT {RULE_COLUMNS}, round(divergence, 3) AS evidence,
           exp(-divergence) * (SELECT count(*) FROM candidates) <= 0.05 AS is_significant
    FROM weighed"""

SEARCH_SUPPORT_FOR_RULE_COUNT_SQL = f"""
    WITH RECURSIVE {GENRE_BASKETS}, {mining_ctes("baskets", support=0.5**13)},
    halvings AS (SELECT k::INTEGER AS attempt, pow(0.5, k) AS min_support FROM range(1, 14) r(k)),
    tried AS (
        SELECT attempt, min_support, count(support) AS n_rules,
               count(*) FILTER {IS_QUALITY} AS n_quality_rules
        FROM halvings LEFT JOIN rules ON support >= min_support GROUP BY ALL)
    SELECT *, attempt = max(attempt) OVER () AS is_final FROM tried
    WHERE attempt <= (SELECT coalesce(min(attempt), 13) FROM tried WHERE n_quality_rules >= 10)"""

MINE_WITH_FALLBACK_SQL = f"""
    WITH RECURSIVE
    common AS (
        SELECT DISTINCT entity_id, item FROM {normalized_rows_sql("clip_views", item="clip_code")}
        WHERE entity_id <> '' AND item <> ''),
    {OUTLIERS},
    baskets AS (
        SELECT list_sort(list(item)) AS items FROM clean GROUP BY entity_id HAVING count(*) >= 2),
    {mining_ctes("baskets", support=0.0001, confidence=0.05)},
    {FALLBACK_ATTEMPTS}
    SELECT * FROM attempts"""

RULES_BY_PLATFORM_SQL = f"""
    WITH RECURSIVE
    pairs AS (
        SELECT DISTINCT item,
               struct_pack(viewer := e.entity_id, platform := coalesce(platform, 'Unknown'))
                   AS entity_id
        FROM {valid_rows_sql("watch_log")} e),
    {PRUNING}, {mining_ctes("baskets", segment="entity_id.platform")}
    SELECT segment AS platform, {RULE_COLUMNS}, {IS_QUALITY} AS is_quality FROM rules"""

MONTHLY_RULE_DRIFT_SQL = f"""
    WITH RECURSIVE
    pairs AS (
        SELECT DISTINCT item,
               struct_pack(viewer := e.entity_id, month := date_trunc('month', played_at)::DATE)
                   AS entity_id
        FROM {valid_rows_sql("watch_log")} e WHERE played_at IS NOT NULL),
    {PRUNING}, {mining_ctes("baskets", segment="entity_id.month")}
    SELECT r.segment AS month_start, r.* EXCLUDE (segment), earlier.lift AS previous_lift
    FROM rules r LEFT JOIN rules earlier
      ON earlier.antecedent = r.antecedent AND earlier.consequent = r.consequent
     AND earlier.segment + INTERVAL 1 MONTH = r.segment"""

SESSION_RULES_SQL = f"""
    WITH RECURSIVE
    plays AS (
        SELECT entity_id, item, played_at,
               played_at > lag(played_at) OVER (PARTITION BY entity_id ORDER BY played_at)
                           + INTERVAL 30 MINUTE AS after_pause
        FROM {valid_rows_sql("watch_log")} WHERE played_at IS NOT NULL),
    numbered AS (
        SELECT entity_id AS viewer, item,
               count(*) FILTER (after_pause) OVER (PARTITION BY entity_id ORDER BY played_at) AS n
        FROM plays),
    pairs AS (SELECT DISTINCT struct_pack(viewer, n) AS entity_id, item FROM numbered),
    {PRUNING}, {mining_ctes("baskets")}
    SELECT {RULE_COLUMNS} FROM rules"""

TITLE_ASSOCIATION_RULES_SQL = f"""
    WITH RECURSIVE {TITLE_PAIRS}, {PRUNING}, {mining_ctes("baskets")}
    SELECT {RULE_COLUMNS}, {IS_QUALITY} AS is_quality FROM rules"""

BRAND_ASSOCIATION_RULES_SQL = f"""
    WITH RECURSIVE
    lines AS (SELECT l_orderkey, p_brand FROM lineitem JOIN part ON p_partkey = l_partkey),
    pairs AS (SELECT DISTINCT entity_id, item FROM {valid_rows_sql("lines", "l_orderkey", "p_brand")}),
    {PRUNING}, {SPLIT}, {mining_ctes("training")}
    SELECT {RULE_COLUMNS}, {IS_QUALITY} AS is_quality FROM rules"""

# Defines the `together` CTE: item pairs that co-occur for an entity in `held`, in both directions.
COOCCURRENCE_CTES = """
    holders AS (SELECT *, count(*) OVER (PARTITION BY item) AS n FROM held),
    together AS (
        SELECT *, (n_both / n_a) / (n_b / (SELECT count(DISTINCT entity_id) FROM held)) AS lift
        FROM (
            SELECT a.item AS item_a, b.item AS item_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both
            FROM holders a JOIN holders b ON a.entity_id = b.entity_id AND a.item <> b.item
            GROUP BY ALL))"""

ITEM_PAIR_AFFINITY_SQL = f"""
    WITH {GENRE_BASKETS}, held AS (SELECT entity_id, unnest(items) AS item FROM baskets), {COOCCURRENCE_CTES}
    SELECT * EXCLUDE (lift), n_both / n_a AS confidence_ab, n_both / n_b AS confidence_ba, lift
    FROM together WHERE item_a < item_b"""

RELATED_TITLES_SQL = f"""
    WITH {TITLE_PAIRS},
    genres AS (
        SELECT content_id AS item, lower(trim(category_name, ' ')) AS genre
        FROM title_catalog WHERE genre <> ''),
    common AS (SELECT * FROM pairs SEMI JOIN genres USING (item)),
    {OUTLIERS}, held AS (SELECT * FROM clean), {COOCCURRENCE_CTES}
    SELECT item_a AS content_id,
           row_number() OVER (PARTITION BY item_a ORDER BY n_both DESC, item_b)::INTEGER AS rank,
           item_b AS related_id, b.genre AS related_genre, n_both, lift
    FROM together JOIN genres a ON a.item = item_a JOIN genres b ON b.item = item_b
    WHERE a.genre <> b.genre AND lift >= 1.2 QUALIFY rank <= 5"""

SCORE_CURATED_RULES_SQL = f"""
    WITH {GENRE_PAIRS}, {CURATED}, baskets AS {UNPRUNED_BASKETS},
    counted AS (
        SELECT rule_id,
               (SELECT count(*) FROM baskets WHERE list_has_all(items, antecedent)) AS n_antecedent,
               (SELECT count(*) FROM baskets WHERE list_has_all(items, consequent)) AS n_consequent,
               (SELECT count(*) FROM baskets WHERE list_has_all(items, antecedent || consequent))
                   AS support_count,
               (SELECT nullif(count(*), 0) FROM baskets) AS n
        FROM curated)
    SELECT * EXCLUDE (n), support_count / n AS support,
           support_count / nullif(n_antecedent, 0) AS confidence,
           confidence / (nullif(n_consequent, 0) / n) AS lift
    FROM counted"""

VIEWING_ORDER_RULES_SQL = f"""
    WITH RECURSIVE started AS (
        SELECT entity_id, item, min(played_at) AS started_at
        FROM {valid_rows_sql("watch_log")} WHERE played_at IS NOT NULL GROUP BY ALL),
    pairs AS (SELECT entity_id, item FROM started), {PRUNING},
    timed AS (
        SELECT * FROM (SELECT entity_id, unnest(items) AS item FROM baskets)
        JOIN started USING (entity_id, item)),
    lists(entity_id, items, ended_at) AS (
        SELECT entity_id, [item], started_at FROM timed
        UNION ALL
        SELECT entity_id, list_append(items, item), started_at
        FROM lists JOIN timed USING (entity_id) WHERE started_at > ended_at),
    followed AS (SELECT items, count(*) AS freq FROM lists GROUP BY ALL)
    SELECT a.items AS antecedent, r.items[-1:] AS consequent, r.freq AS support_count,
           r.freq / (SELECT count(*) FROM baskets) AS support, r.freq / a.freq AS confidence
    FROM followed r JOIN followed a ON a.items = r.items[:-2]
    WHERE r.freq / (SELECT count(*) FROM baskets) >= 0.001 AND r.freq / a.freq >= 0.1"""

TITLE_AFFINITY_GROUPS_SQL = f"""
    WITH RECURSIVE {TITLE_PAIRS}, {PRUNING},
    held AS (
        SELECT *, count(*) OVER (PARTITION BY item) AS n, (SELECT count(*) FROM baskets) AS n_all
        FROM (SELECT entity_id, unnest(items) AS item FROM baskets)),
    links AS (
        SELECT a.item, b.item AS other FROM held a JOIN held b USING (entity_id)
        WHERE a.item <> b.item GROUP BY a.item, b.item, a.n, b.n, a.n_all
        HAVING count(*) >= 30 AND count(*) / a.n_all >= 0.001 AND count(*) / a.n >= 0.1
           AND count(*) / b.n >= 0.1 AND count(*) * a.n_all / (a.n * b.n) >= 1.2),
    reached(item, other) AS (
        SELECT item, item FROM links
        UNION
        SELECT r.item, l.other FROM reached r JOIN links l ON l.item = r.other),
    members AS (SELECT item, min(other) AS group_id FROM reached GROUP BY item),
    shelves AS (
        SELECT group_id, count(DISTINCT item) AS group_size,
               count(DISTINCT entity_id) AS group_audience
        FROM members JOIN held USING (item) GROUP BY group_id)
    SELECT item AS content_id, count(*) AS n_links, group_id, group_size, group_audience
    FROM links JOIN members USING (item) JOIN shelves USING (group_id) GROUP BY ALL"""

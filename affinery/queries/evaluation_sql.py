"""DuckDB reference SQL for the evaluation queries."""

from affinery.queries.inputs_sql import (
    GENRE_BASKETS,
    GENRE_RULES,
    IS_QUALITY,
    QUALITY_RULES,
    SPLIT,
    TRAINING_RULES,
    mining_ctes,
    suggested,
    valid_rows_sql,
)
from affinery.queries.recommending_sql import PREDICTION, RANK

SUGGESTIONS_CTE = f"offers AS {suggested('cases')}"


def scores(condition: str, n_test: str = "(SELECT count(*) FROM cases)") -> str:
    """Build the `coverage` and `hit_rate` expressions for `offers` rows matching `condition`."""
    return f"""
        coalesce((SELECT count(DISTINCT entity_id) FROM offers WHERE {condition})
                 / nullif({n_test}, 0), 0) AS coverage,
        coalesce((SELECT count(DISTINCT entity_id) FROM offers
                  WHERE {condition} AND item = held_out)
                 / nullif({n_test}, 0), 0) AS hit_rate"""


HOLDOUT_PREDICTIONS_SQL = f"""
    WITH RECURSIVE {TRAINING_RULES}, {SUGGESTIONS_CTE}
    SELECT c.*, {PREDICTION} FROM cases c LEFT JOIN offers USING (entity_id) GROUP BY ALL"""

EVALUATION_METRICS_SELECT = f"""
    SELECT (SELECT count(*) FROM cases) AS n_test, count(DISTINCT entity_id) AS n_covered,
           count(DISTINCT entity_id) FILTER (item = held_out) AS n_hit, {scores("true")}
    FROM offers"""

EVALUATE_RECOMMENDER_SQL = (
    f"WITH RECURSIVE {TRAINING_RULES}, {SUGGESTIONS_CTE} {EVALUATION_METRICS_SELECT}"
)

EVALUATE_LATEST_ITEM_SQL = f"""
    WITH RECURSIVE {TRAINING_RULES},
    started AS (
        SELECT entity_id, item, min(played_at) AS started_at FROM {valid_rows_sql("watch_log")} GROUP BY ALL)
    FROM (
        WITH cases AS (
            SELECT entity_id, [x FOR x IN test.items IF x <> item] AS items, item AS held_out
            FROM test JOIN started USING (entity_id) WHERE list_contains(test.items, item)
            QUALIFY row_number() OVER (
                PARTITION BY entity_id ORDER BY started_at DESC NULLS LAST, item DESC) = 1),
        {SUGGESTIONS_CTE} {EVALUATION_METRICS_SELECT})"""

COVERAGE_SQL = f"SELECT n_test, n_covered, coverage FROM ({EVALUATE_RECOMMENDER_SQL})"

HIT_RATE_SQL = f"SELECT n_test, n_hit, hit_rate FROM ({EVALUATE_RECOMMENDER_SQL})"

IN_RULE_SET = f"(rule_set = 'all' OR {IS_QUALITY})"

COMPARE_RULE_SETS_SQL = f"""
    WITH RECURSIVE {TRAINING_RULES}, {SUGGESTIONS_CTE}
    SELECT rule_set, (SELECT count(*) FROM rules WHERE {IN_RULE_SET}) AS n_rules,
           (SELECT count(*) FROM cases) AS n_test, {scores(IN_RULE_SET)}
    FROM (VALUES ('all'), ('quality')) sets(rule_set)"""

MEETS_THRESHOLDS = "support >= min_support AND confidence >= min_confidence"

THRESHOLD_SWEEP_SQL = f"""
    WITH RECURSIVE {GENRE_BASKETS}, {SPLIT},
    {mining_ctes("training", support=0.0001, confidence=0.05)}, {SUGGESTIONS_CTE},
    grid AS (
        SELECT min_support, unnest([0.05, 0.1, 0.5]::DOUBLE[]) AS min_confidence
        FROM (SELECT unnest([0.01, 0.001, 0.0005, 0.0001]::DOUBLE[]) AS min_support))
    SELECT *, (SELECT count(*) FROM rules WHERE {MEETS_THRESHOLDS}) AS n_rules,
           {scores(MEETS_THRESHOLDS)}
    FROM grid"""

HIT_RATE_BY_ITEM_SQL = f"""
    WITH RECURSIVE {TRAINING_RULES},
    trials AS (
        SELECT entity_id, hidden, [x FOR x IN whole IF x <> hidden] AS items
        FROM (SELECT entity_id, items AS whole, unnest(items) AS hidden FROM test)),
    hits AS (
        SELECT DISTINCT entity_id, hidden, true AS hit
        FROM {suggested("trials")} WHERE item = hidden)
    SELECT hidden AS item, count(*) AS n_trials, count(hit) AS n_hit, n_hit / n_trials AS hit_rate
    FROM trials LEFT JOIN hits USING (entity_id, hidden) GROUP BY hidden"""

HIT_RATE_AT_K_SQL = f"""
    WITH RECURSIVE {TRAINING_RULES}, {SUGGESTIONS_CTE},
    popularity AS (
        SELECT item, count(*) AS confidence
        FROM (SELECT unnest(items) AS item FROM training) GROUP BY item),
    ranked AS (
        SELECT 'rules' AS method, item = held_out AS hit, {RANK} FROM (
            SELECT entity_id, held_out, item, max(confidence) AS confidence
            FROM offers GROUP BY ALL)
        UNION ALL
        SELECT 'popular', item = held_out, {RANK}
        FROM cases JOIN popularity ON NOT list_contains(items, item)),
    lists AS (
        SELECT method, unnest([1, 3, 5]) AS k FROM (VALUES ('rules'), ('popular')) m(method))
    SELECT *, coalesce(n_hit / nullif(n_test, 0), 0) AS hit_rate FROM (
        SELECT *, (SELECT count(*) FROM cases) AS n_test,
               (SELECT count(*) FROM ranked WHERE method = lists.method AND hit AND rank <= k)
                   AS n_hit
        FROM lists)"""

CROSS_VALIDATE_RECOMMENDER_SQL = f"""
    WITH RECURSIVE {GENRE_BASKETS}, {SPLIT},
    folds AS (SELECT unnest([0, 1, 2, 3, 4]) AS fold),
    folded AS (
        SELECT entity_id, bucket // 2000 AS own_fold, b.items[:-2] AS items, b.items[-1] AS held_out
        FROM bucketed b),
    {mining_ctes("bucketed JOIN folds ON fold <> bucket // 2000", segment="fold")},
    offers AS (SELECT * FROM {suggested("folded")} WHERE segment = own_fold)
    SELECT *, (SELECT count(*) FROM rules WHERE segment = fold) AS n_rules,
           {scores("segment = fold", "n_test")}
    FROM (SELECT fold, (SELECT count(*) FROM folded WHERE own_fold = fold) AS n_test FROM folds)"""

RULE_HOLDOUT_CHECK_SQL = f"""
    WITH RECURSIVE {TRAINING_RULES},
    tested AS (
        SELECT antecedent, consequent, confidence AS train_confidence,
               (SELECT count(*) FROM test WHERE list_has_all(items, antecedent))
                   AS n_test_antecedent,
               (SELECT count(*) FROM test WHERE list_has_all(items, antecedent || consequent))
                   AS n_test_both,
               (SELECT avg(list_has_all(items, consequent)::INTEGER) FROM test) AS consequent_share
        FROM {QUALITY_RULES})
    SELECT * EXCLUDE (consequent_share),
           n_test_both / nullif(n_test_antecedent, 0) AS test_confidence,
           test_confidence / nullif(consequent_share, 0) AS test_lift
    FROM tested"""

BACKTEST_ON_DELIVERIES_SQL = f"""
    WITH RECURSIVE {GENRE_RULES},
    taken_up AS (
        SELECT entity_id, item FROM {valid_rows_sql("watch_deliveries")} SEMI JOIN baskets USING (entity_id)
        EXCEPT SELECT entity_id, item FROM pairs),
    judged AS (SELECT * FROM baskets SEMI JOIN taken_up USING (entity_id)),
    offers AS (SELECT DISTINCT entity_id, item FROM {suggested("judged")})
    SELECT (SELECT count(*) FROM judged) AS n_entities,
           (SELECT count(*) FROM offers) AS n_suggested,
           (SELECT count(*) FROM taken_up) AS n_new, count(*) AS n_matched,
           coalesce(count(DISTINCT entity_id) / (SELECT nullif(count(*), 0) FROM judged), 0)
               AS hit_rate
    FROM offers JOIN taken_up USING (entity_id, item)"""

"""Common table expressions (CTEs) shared by the DuckDB reference queries.

They deliberately use naive algorithms, such as enumerating every subset of every basket, so that
they verify the Spark jobs independently rather than duplicate their logic.
"""

SENTINELS = (
    "('true', 'false', 'null', 'none', 'nan', 'undefined', 'unknown', 'n/a', '-', '')"
)
IS_QUALITY = "(lift >= 1.2 AND support_count >= 30)"
RULE_COLUMNS = "antecedent, consequent, support_count, support, confidence, lift"

AUDIT_COUNTERS = f"""
    count(*) FILTER (entity_id IS NULL) AS null_watcher_id,
    count(*) FILTER (item IS NULL) AS null_category,
    count(*) FILTER (entity_id = '') AS empty_watcher_id,
    count(*) FILTER (item IN {SENTINELS}) AS invalid_category_value,
    count(*) FILTER (NOT regexp_matches(item, '^[a-z]')) AS category_not_starting_with_letter"""


def normalized_rows_sql(
    source: str, entity: str = "hash_watcher_id", item: str = "category_name"
) -> str:
    """Build a subquery that adds normalized `entity_id` and `item` columns to `source`."""
    return f"""(
        SELECT *, trim({entity}::VARCHAR, ' ') AS entity_id, lower(trim({item}, ' ')) AS item
        FROM {source})"""


def valid_rows_sql(
    source: str, entity: str = "hash_watcher_id", item: str = "category_name"
) -> str:
    """Build a subquery that selects the rows from `normalized_rows_sql` that pass validation."""
    return f"""(
        SELECT * FROM {normalized_rows_sql(source, entity, item)}
        WHERE entity_id <> '' AND item NOT IN {SENTINELS}
          AND regexp_matches(item, '^[a-z]') AND length(item) >= 3)"""


def item_set_sql(names: str) -> str:
    """Build an expression that converts raw names to a normalized, deduplicated, sorted itemset."""
    return f"""coalesce(list_sort(list_distinct(
        [lower(trim(name, ' ')) FOR name IN {names} IF trim(name, ' ') <> ''])), [])"""


def mining_ctes(
    baskets: str, segment: str = "0", support: float = 0.001, confidence: float = 0.1
) -> str:
    """Build CTEs that mine `itemsets` and `rules` per segment. Requires WITH RECURSIVE."""
    return f"""
    subsets(segment, items, rest) AS (
        SELECT {segment}, items[1:0], items FROM {baskets}
        UNION ALL
        SELECT segment, list_append(items, rest[i]), rest[i + 1:]
        FROM (SELECT *, unnest(range(1, len(rest) + 1)) AS i FROM subsets)),
    counted AS (SELECT segment, items, count(*) AS freq FROM subsets GROUP BY ALL),
    itemsets AS (
        SELECT s.*, everything.freq AS n
        FROM counted s JOIN counted everything USING (segment)
        WHERE len(everything.items) = 0 AND len(s.items) > 0
          AND s.freq >= {support} * everything.freq),
    candidates AS (
        SELECT segment, freq, n, [x FOR x IN items IF x <> y] AS antecedent, [y] AS consequent
        FROM (SELECT *, unnest(items) AS y FROM itemsets WHERE len(items) > 1)),
    rules AS (
        SELECT r.segment, antecedent, consequent, r.freq AS support_count, r.freq / r.n AS support,
               r.freq / a.freq AS confidence, (r.freq / a.freq) / (c.freq / r.n) AS lift
        FROM candidates r
        JOIN itemsets a ON a.segment = r.segment AND a.items = antecedent
        JOIN itemsets c ON c.segment = r.segment AND c.items = consequent
        WHERE r.freq / a.freq >= {confidence})"""


def suggested(baskets: str, rules: str = "rules") -> str:
    """Build a subquery that joins each basket to the matching rules that recommend a new `item`."""
    return f"""(
        SELECT * FROM (SELECT *, unnest(items) AS held FROM {baskets})
        JOIN (SELECT *, antecedent[1] AS held, unnest(consequent) AS item FROM {rules}) USING (held)
        WHERE list_has_all(items, antecedent) AND NOT list_contains(items, item))"""


# Compute `activity` and its `cutoff` from the `common` pairs; `clean` excludes outlier entities.
OUTLIERS = """
    activity AS (SELECT entity_id, count(*) AS n_items FROM common GROUP BY ALL),
    cutoff AS (
        SELECT min(n_items) AS cutoff FROM (
            SELECT n_items FROM activity
            QUALIFY 100 * count(*) OVER (ORDER BY n_items) >= 99 * count(*) OVER ())),
    clean AS (
        SELECT * FROM common
        QUALIFY count(*) OVER (PARTITION BY entity_id) <= (SELECT cutoff FROM cutoff))"""

# Build `baskets` from distinct `pairs`, dropping rare items, outlier entities, dominant items
# and single-item baskets.
PRUNING = f"""
    common AS (SELECT * FROM pairs QUALIFY count(*) OVER (PARTITION BY item) >= 50),
    {OUTLIERS},
    dominant AS (
        SELECT item, count(*) AS n_entities,
               count(*) / (SELECT count(DISTINCT entity_id) FROM clean) AS share
        FROM clean GROUP BY item HAVING share > 0.7),
    baskets AS (
        SELECT entity_id, list_sort(list(item)) AS items
        FROM clean ANTI JOIN dominant USING (item) GROUP BY ALL HAVING count(*) >= 2)"""

# Split `baskets` into `training` and `test`, and build leave-one-out `cases` from the test set.
SPLIT = """
    bucketed AS (
        SELECT *, ('0x' || md5('42:' || entity_id)[1:8])::BIGINT % 10000 AS bucket FROM baskets),
    training AS (SELECT entity_id, items FROM bucketed WHERE bucket < 8000),
    test AS (SELECT entity_id, items FROM bucketed WHERE bucket >= 8000),
    cases AS (SELECT entity_id, test.items[:-2] AS items, test.items[-1] AS held_out FROM test)"""

GENRE_PAIRS = (
    f"pairs AS (SELECT DISTINCT entity_id, item FROM {valid_rows_sql('watch_log')})"
)
GENRE_BASKETS = f"{GENRE_PAIRS}, {PRUNING}"
GENRE_RULES = f"{GENRE_BASKETS}, {mining_ctes('baskets')}"
TRAINING_RULES = f"{GENRE_BASKETS}, {SPLIT}, {mining_ctes('training')}"
QUALITY_RULES = f"(SELECT * FROM rules WHERE {IS_QUALITY})"
UNPRUNED_BASKETS = (
    "(SELECT entity_id, list_sort(list(item)) AS items FROM pairs GROUP BY ALL)"
)

TITLE_PAIRS = """
    pairs AS (
        SELECT DISTINCT trim(hash_watcher_id, ' ') AS entity_id, content_id AS item
        FROM watch_log WHERE entity_id <> '' AND content_id IS NOT NULL)"""

REQUESTS = f"""
    requests AS (SELECT DISTINCT request_id, {item_set_sql("basket")} AS items FROM basket_requests)"""

CURATED = f"""
    curated AS (
        SELECT * FROM (
            SELECT rule_id, {item_set_sql("antecedent")} AS antecedent,
                   {item_set_sql("consequent")} AS consequent
            FROM curated_rules)
        WHERE len(antecedent) > 0 AND len(consequent) > 0)"""

# Parse each CSV line into `fields`; `records` holds the non-header rows as string columns.
CSV_RECORDS = """
    lines AS (
        SELECT line_no, [
            nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
        FROM watch_csv_lines WHERE trim(line_text) <> ''),
    records AS (
        SELECT fields[1] AS play_id, fields[2] AS hash_watcher_id, fields[3] AS played_at,
               fields[4] AS watch_seconds, fields[5] AS playback_speed, fields[6] AS area_code,
               fields[7] AS autoplay, fields[8] AS title, fields[9] AS is_premium,
               fields[10] AS category_name, fields[11] AS platform, fields[12] AS os
        FROM lines WHERE line_no > 1)"""

"""DuckDB reference queries for ``joining``."""

_PAYMENTS_AND_CHECKS = """
    SELECT transaction_id, card_id, amount, product_code,
        check_id, device_type, device_info, trust_score
    FROM card_transactions {} JOIN device_checks USING (transaction_id)"""

PAYMENTS_WITH_CHECKS = _PAYMENTS_AND_CHECKS.format("LEFT")

ALL_PAYMENTS_AND_CHECKS = _PAYMENTS_AND_CHECKS.format("FULL")

CARDS_WITH_PAYMENTS = """
    SELECT card_id, transaction_id, amount, product_code, network, funding, credit_limit
    FROM card_transactions RIGHT JOIN cards USING (card_id)"""

_COVERAGE = """
    SELECT '{table}' AS right_table, side, coalesce(sum(n), 0)::BIGINT AS n_rows,
        count(k) AS n_keys, coalesce(sum(n) FILTER (k IS NULL), 0)::BIGINT AS n_null_keys,
        coalesce(max(n) FILTER (k IS NOT NULL), 0) AS max_rows_per_key
    FROM (VALUES ('both'), ('left_only'), ('right_only')) sides(side)
    LEFT JOIN (
        SELECT {key} AS k, count(*) AS n, CASE WHEN in_left AND in_right THEN 'both'
            WHEN in_left THEN 'left_only' ELSE 'right_only' END AS side
        FROM (SELECT {key}, true AS in_left FROM card_transactions)
        FULL JOIN (SELECT {key}, true AS in_right FROM {table}) USING ({key})
        GROUP BY ALL) USING (side)
    GROUP BY side"""

JOIN_COVERAGE = f"""
    {_COVERAGE.format(table="cards", key="card_id")}
    UNION ALL {_COVERAGE.format(table="device_checks", key="transaction_id")}"""

ENRICHED_PAYMENTS = """
    SELECT transaction_id, card_id, CASE WHEN NOT isnan(amount) THEN amount ELSE 0 END AS amount,
        network, funding, network || funding AS card_kind, coalesce(n, 0) AS n_checks, device_type,
        CASE WHEN NOT isnan(trust_score) THEN trust_score ELSE 0 END AS trust_score
    FROM (SELECT DISTINCT transaction_id, card_id, amount FROM card_transactions)
    LEFT JOIN cards USING (card_id)
    LEFT JOIN (
        SELECT *, count(*) OVER (PARTITION BY transaction_id) AS n FROM device_checks
        QUALIFY check_id = max(check_id) OVER (PARTITION BY transaction_id)
    ) USING (transaction_id)"""

BRIEFS_WITH_MARKETS = """
    SELECT campaign_id, market_id, market_name, area, households
    FROM campaign_briefs LEFT JOIN markets USING (market_id)"""

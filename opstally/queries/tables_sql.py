"""DuckDB reference SQL for the lookup and report queries with their default arguments."""

SCAN_SAVED_QUERY = """
SELECT market_id, cal_year, cal_month, sum(total)::DECIMAL(28, 2) AS total,
       sum(reputation)::DECIMAL(28, 2) AS reputation, count(total) AS days_reported
FROM daily_revenue GROUP BY ALL
"""

SCAN_PARAMETERIZED = """
SELECT object_id AS account_id, count(*) AS entries, min(ts) AS first_seen,
       (DATE '2024-10-23' - min(ts)::DATE)::INT AS days_since_first
FROM activity_log
WHERE object_type IN ('user', 'user_data')
  AND object_id IN (
      SELECT unnest(managers) FROM deal_requests
      WHERE pool = (SELECT first(pool ORDER BY ts DESC, request_id DESC) FROM deal_requests)
  )
GROUP BY object_id
"""

SCAN_BY_KEYS = """
SELECT txn_id, payload FROM billing_transactions
WHERE txn_id IN (
    SELECT unnest(transaction_ids) FROM crm_deals
    WHERE deal_id IN (SELECT deal_id FROM deal_requests)
)
"""

EXPLODE_LIST = """
WITH lists AS (
    SELECT event_id, if(json_valid(tag_text), tag_text, '{}') AS document,
           CASE WHEN json_type(document) = 'ARRAY'
                     AND list_has_all(['VARCHAR', 'NULL'], json_type(document, '$[*]'))
                THEN from_json(document, '["VARCHAR"]')
                WHEN tag_text IS NULL THEN [] ELSE [tag_text] END AS tags
    FROM source_events
)
SELECT event_id, unnest(range(len(tags)))::INT AS tag_position, unnest(tags) AS tag FROM lists
UNION ALL
SELECT event_id, NULL, NULL FROM lists WHERE len(tags) = 0
"""

TOTAL_ROW = """
SELECT false AS is_total, market_id, revenue_date, days_in_data, total, reputation
FROM daily_revenue
UNION ALL
SELECT true, NULL, NULL, coalesce(sum(days_in_data), 0)::BIGINT,
       coalesce(sum(total), 0)::DECIMAL(28, 2), coalesce(sum(reputation), 0)::DECIMAL(28, 2)
FROM daily_revenue
"""

SUBTOTAL_ROWS = """
SELECT 'detail' AS row_kind, pm_id, product, count(*) AS plan_rows, count(DISTINCT org_id) AS orgs
FROM renewal_plan GROUP BY pm_id, product
UNION ALL
SELECT 'manager', pm_id, NULL, count(*), count(DISTINCT org_id) FROM renewal_plan GROUP BY pm_id
UNION ALL
SELECT 'total', NULL, NULL, count(*), count(DISTINCT org_id) FROM renewal_plan
"""

WITH RECURSIVE nodes(node_kind, node_id) AS (
    SELECT 'provider', prov_id FROM providers UNION ALL SELECT 'account', user_id FROM employees
), links(a, b) AS (
    SELECT 'provider:' || p.prov_id, 'account:' || user_id FROM providers p JOIN employees USING (user_id)
    UNION
    SELECT 'provider:' || prov_id, 'account:' || e.user_id FROM providers JOIN employees e USING (prov_id)
), reach(node_kind, node_id, other) AS (
    SELECT node_kind, node_id, node_kind || ':' || node_id FROM nodes
    UNION
    SELECT node_kind, node_id, b
    FROM reach JOIN (SELECT a, b FROM links UNION ALL SELECT b, a FROM links) ON a = other
)
SELECT *,
       count(*) FILTER (node_kind = 'provider') OVER (PARTITION BY group_id) AS group_providers,
       count(*) FILTER (node_kind = 'account') OVER (PARTITION BY group_id) AS group_accounts
FROM (SELECT node_kind, node_id, min(other) AS group_id FROM reach GROUP BY ALL)

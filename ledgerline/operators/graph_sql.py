"""Reference SQL (DuckDB) for trading networks, by recursive reachability."""

TRADING_NETWORKS_SQL = """
WITH RECURSIVE edges AS (
    SELECT DISTINCT client_name AS c, seller_name AS s FROM purchases
    WHERE client_name IS NOT NULL AND client_name <> ''
      AND seller_name IS NOT NULL AND seller_name <> ''
),
reach(c, s) AS (
    SELECT c, s FROM edges
    UNION
    SELECT r.c, e2.s
    FROM reach r JOIN edges e1 ON e1.s = r.s JOIN edges e2 ON e2.c = e1.c
),
labels AS (
    SELECT c, min(s) AS component, count(DISTINCT s) AS n_sellers FROM reach GROUP BY c
)
SELECT c AS client_name, component, count(*) OVER (PARTITION BY component) AS n_clients, n_sellers
FROM labels
"""

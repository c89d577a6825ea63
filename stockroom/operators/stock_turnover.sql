WITH days AS (
    SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2022-01-01', DATE '2026-06-30', INTERVAL 1 DAY) s(d)
), moved AS (
    SELECT l.store_code, s.store_name, p.category, greatest(txn_date, DATE '2022-01-01') AS d,
           SUM(in_qty - out_qty) AS net, SUM(CASE WHEN source_type = 'SALE' THEN out_qty - in_qty ELSE 0 END) AS sold
    FROM ({stock_ledger}) l JOIN store_master s USING (store_code) JOIN product_file p USING (barcode)
    WHERE txn_date <= DATE '2026-06-30'
    GROUP BY ALL
), groups AS (SELECT store_code, store_name, category, SUM(sold) AS sold FROM moved GROUP BY ALL
), balances AS (
    SELECT g.store_code, g.category, SUM(coalesce(m.net, 0)) OVER (PARTITION BY g.store_code, g.category ORDER BY days.d) AS bal
    FROM groups g CROSS JOIN days LEFT JOIN moved m
      ON m.store_code = g.store_code AND m.category IS NOT DISTINCT FROM g.category AND m.d = days.d
), means AS (SELECT store_code, category, CAST(SUM(bal) AS DOUBLE) / COUNT(*) AS mean FROM balances GROUP BY ALL)
SELECT g.store_code, g.store_name, g.category, CAST(g.sold AS DECIMAL(19,4)) AS lt_sale_qty, mean AS avg_on_hand_qty,
       CASE WHEN mean > 0 THEN CAST(g.sold AS DOUBLE) / mean END AS turnover
FROM groups g JOIN means m ON m.store_code = g.store_code AND m.category IS NOT DISTINCT FROM g.category

WITH lines AS (
    SELECT CAST(date_trunc('month', s.txn_date) AS DATE) AS month, s.store_code, s.sale_qty - s.rtn_qty AS q,
           (SELECT MAX(category) FROM product_file p WHERE p.barcode = s.barcode) AS category,
           coalesce(s.cpu, f.cpu) AS cpu, coalesce(s.mrp, f.mrp) AS mrp
    FROM sale s LEFT JOIN ({collapse_prices}) f ON f.sal_barcode = s.sal_barcode
)
SELECT month, store_code, category, CAST(SUM(q) AS DECIMAL(19,4)) AS net_qty,
       CAST(SUM(q * mrp) FILTER (cpu IS NOT NULL) AS DECIMAL(38,8)) AS revenue,
       CAST(SUM(q * cpu) FILTER (mrp IS NOT NULL) AS DECIMAL(38,8)) AS cost_value,
       CAST(SUM(q * (mrp - cpu)) AS DECIMAL(38,8)) AS margin,
       CAST(coalesce(SUM(q) FILTER (cpu IS NULL OR mrp IS NULL), 0) AS DECIMAL(19,4)) AS unpriced_qty
FROM lines GROUP BY month, store_code, category

-- Quantities of each batch in a store at current prices; item_moved tells whether its item ever moved there.
WITH quantities AS (
    SELECT store_code, barcode, sal_barcode, opening_qty, on_hand_qty, pending_qty, 0 AS sold FROM ({stock_position})
    UNION ALL
    SELECT store_code, barcode, sal_barcode, 0, 0, 0, lt_sale_qty FROM ({lifetime_sales})
),
batches AS (
    SELECT store_code, barcode, sal_barcode, CAST(SUM(opening_qty) AS DECIMAL(19,4)) AS opening,
           CAST(SUM(on_hand_qty) AS DECIMAL(19,4)) AS on_hand, CAST(SUM(pending_qty) AS DECIMAL(19,4)) AS pending,
           CAST(SUM(on_hand_qty + pending_qty) AS DECIMAL(19,4)) AS gross, CAST(SUM(sold) AS DECIMAL(19,4)) AS sold
    FROM quantities GROUP BY ALL
)
SELECT store_code, store_name, barcode, sal_barcode, user_barcode, category, sub_category, item_name, cpu, mrp,
       opening AS opening_stock_qty, on_hand AS on_hand_stock_qty, pending AS pending_stock_qty,
       gross AS gross_stock_qty, sold AS lt_sale_qty,
       CAST(opening * cpu AS DECIMAL(38,8)) AS opening_cost_value, CAST(on_hand * cpu AS DECIMAL(38,8)) AS on_hand_cost_value,
       CAST(pending * cpu AS DECIMAL(38,8)) AS pending_cost_value, CAST(gross * cpu AS DECIMAL(38,8)) AS gross_cost_value,
       CAST(opening * mrp AS DECIMAL(38,8)) AS opening_sal_value, CAST(on_hand * mrp AS DECIMAL(38,8)) AS on_hand_sal_value,
       CAST(pending * mrp AS DECIMAL(38,8)) AS pending_sal_value, CAST(gross * mrp AS DECIMAL(38,8)) AS gross_sal_value,
       (store_code, barcode) IN (SELECT (store_code, barcode) FROM ({movement_history})) AS item_moved
FROM batches JOIN store_master USING (store_code) JOIN product_file USING (barcode)
LEFT JOIN (SELECT sal_barcode, MAX(cpu) AS cpu, MAX(mrp) AS mrp FROM product_stock GROUP BY ALL) USING (sal_barcode)

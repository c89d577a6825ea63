WITH lines AS (SELECT DISTINCT invoice_no, barcode FROM sale WHERE sale_qty > 0),
counts AS (SELECT barcode, COUNT(*) AS n FROM lines GROUP BY barcode),
pairs AS (
    SELECT a.barcode AS item_a, b.barcode AS item_b, COUNT(*) AS invoices
    FROM lines a JOIN lines b ON a.invoice_no = b.invoice_no AND a.barcode < b.barcode GROUP BY ALL
), found AS (
    SELECT item_a, item_b, invoices, a.n AS invoices_a, b.n AS invoices_b,
           CAST(invoices * (SELECT COUNT(DISTINCT invoice_no) FROM lines) AS DOUBLE) / (a.n * b.n) AS lift
    FROM pairs JOIN counts a ON a.barcode = item_a JOIN counts b ON b.barcode = item_b
)
SELECT * FROM found WHERE invoices >= 3 AND lift > 1

SELECT invoice_no, txn_date, store_code, barcode, sal_barcode, cpu, mrp, sale_qty, rtn_qty FROM sale WHERE txn_date >= DATE '2026-11-15'

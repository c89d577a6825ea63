SELECT store_code, barcode, sal_barcode FROM ({listed_rows})

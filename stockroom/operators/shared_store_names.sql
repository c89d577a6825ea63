SELECT store_name, list(DISTINCT store_code ORDER BY store_code) AS store_codes
FROM store_master GROUP BY store_name HAVING COUNT(DISTINCT store_code) >= 2

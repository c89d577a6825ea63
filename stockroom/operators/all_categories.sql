SELECT DISTINCT category FROM product_file WHERE category IS NOT NULL ORDER BY category

SELECT scan_date, product_id, if(lag(money) OVER scans IS NULL, 'insert', 'update') AS change,
    name, category, money AS price, lag(category) OVER scans AS old_category,
    lag(money) OVER scans AS old_price
FROM taken_products
WINDOW scans AS (PARTITION BY product_id ORDER BY scan_date)
QUALIFY (name, category, money, created_at) IS DISTINCT FROM
    lag((name, category, money, created_at)) OVER scans

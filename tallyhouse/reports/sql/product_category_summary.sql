SELECT category, count(*) AS products_cnt, min(money) AS min_price, max(money) AS max_price,
    ((sign(sum(money)) * (((200 * abs(sum(money)))::HUGEINT + count(*)) // (2 * count(*))))::BIGINT
        * 0.01)::DECIMAL(12, 2) AS avg_price
FROM loaded_products
GROUP BY category

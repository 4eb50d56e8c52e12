SELECT doc ->> 'product_id' AS product_id, doc ->> 'name' AS name, doc ->> 'category' AS category,
    try_cast(round(try_cast(doc ->> 'price' AS DECIMAL(38, 24)), 2) AS DECIMAL(12, 2)) AS price,
    try_cast(doc ->> 'created_at' AS TIMESTAMPTZ) AS created_at
FROM json_documents
WHERE collection = 'products' AND price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY scan_date DESC, ingest_seq) = 1

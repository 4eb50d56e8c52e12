SELECT doc ->> 'user_id' AS user_id, doc ->> 'name' AS name, doc ->> 'email' AS email,
    try_cast(doc ->> 'created_at' AS TIMESTAMPTZ) AS created_at
FROM json_documents
WHERE collection = 'users'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY scan_date DESC, ingest_seq) = 1

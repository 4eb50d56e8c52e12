WITH objects AS (
    SELECT ingest_seq, collection, doc, count(*) OVER (PARTITION BY collection) AS total
    FROM json_lines WHERE collection IS NOT NULL AND doc IS NOT NULL
),
members AS (
    SELECT ingest_seq, collection, total, m.key AS field, m.type, m.value
    FROM objects, json_each(doc) m
),
fields AS (
    SELECT ingest_seq, collection, total, field, type FROM members
    UNION ALL
    SELECT ingest_seq, collection, total, field || '.' || c.key, c.type
    FROM (SELECT * FROM members WHERE type = 'OBJECT') parent, json_each(parent.value) c
),
present AS (
    SELECT collection, field, count(DISTINCT ingest_seq) AS present FROM fields GROUP BY ALL
)
SELECT collection, field,
    CASE WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    count(DISTINCT ingest_seq) AS documents, total - present AS absent_documents
FROM fields JOIN present USING (collection, field)
GROUP BY ALL

SELECT ingest_seq, collection,
    CASE
        WHEN collection IS NULL OR collection NOT IN (SELECT collection FROM collections)
            THEN 'unknown_collection'
        WHEN doc IS NULL THEN 'not_an_object'
        WHEN mistyped THEN 'wrong_type'
        ELSE 'missing_field'
    END AS reason,
    deliveries
FROM json_lines LEFT JOIN json_verdicts USING (ingest_seq)
WHERE coalesce(mistyped OR incomplete, true)

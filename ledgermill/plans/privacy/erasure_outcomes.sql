-- uses: erasure_decisions, erased_records
SELECT request_id, outcome, count(record_id) AS anonymized_records,
       coalesce(string_agg(DISTINCT source_table, ',' ORDER BY source_table), '') AS anonymized_tables
FROM erasure_decisions LEFT JOIN erased_records USING (request_id) GROUP BY ALL

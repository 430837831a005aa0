-- The readable usage events of tenants.
-- uses: distinct_events
SELECT event_id, tenant_id, occurred_at, body ->> '$.resource' AS resource,
       try_cast(body ->> '$.amount' AS BIGINT) AS amount
FROM distinct_events
WHERE event_name = 'usage.recorded' AND tenant_id IS NOT NULL
  AND json_type(body, '$.resource') = 'VARCHAR' AND json_type(body, '$.amount') IN ('BIGINT', 'UBIGINT')

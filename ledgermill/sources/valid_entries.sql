-- The landed records without faults, with the fields that all kinds share. is_latest marks the version that wins.
-- uses: landed_entries, field_faults
SELECT *, erp_key IS NULL OR firm_no IS NULL OR row_number() OVER (
           PARTITION BY service_name, tenant_id, firm_no, erp_key
           ORDER BY changed_at DESC NULLS LAST, call_id DESC, record_no DESC) = 1 AS is_latest
FROM (
    SELECT *,
           try_cast(entry ->> '_key' AS BIGINT) AS erp_key,
           try_cast(entry ->> '_level1' AS INT) AS firm_no,
           try_cast(entry ->> '_level2' AS INT) AS period_no,
           CASE WHEN service_name LIKE 'scf%' THEN try_cast(entry ->> '_cdate' AS TIMESTAMP) END AS changed_at,
           coalesce(entry ->> 'aktif', 'true') IN ('true', '1') AS is_active
    FROM landed_entries ANTI JOIN field_faults USING (call_id, record_no)
)

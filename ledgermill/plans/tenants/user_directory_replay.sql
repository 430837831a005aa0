-- uses: distinct_requests
WITH accepted AS (
    FROM (SELECT tenant_id, subject_id, seq, received_at, command, user_id, user_args AS a FROM distinct_requests)
    WHERE tenant_id IS NOT NULL AND subject_id IS NOT NULL AND CASE command
        WHEN 'create_user' THEN a.email IS NOT NULL AND coalesce(a.user_role, 'user') IN ('admin', 'user', 'viewer')
        WHEN 'update_user' THEN coalesce(a.user_role, 'user') IN ('admin', 'user', 'viewer')
        WHEN 'delete_user' THEN user_id IS DISTINCT FROM subject_id END
), created AS (
    FROM accepted WHERE command = 'create_user' QUALIFY seq = min(seq) OVER (PARTITION BY tenant_id, subject_id)
), deleted AS (
    SELECT d.* FROM accepted d JOIN created c USING (tenant_id, subject_id)
    WHERE d.command = 'delete_user' AND d.seq > c.seq
    QUALIFY d.seq = min(d.seq) OVER (PARTITION BY tenant_id, subject_id)
), updated AS (
    SELECT tenant_id, subject_id, arg_max(u.a.full_name, u.seq) AS full_name,
           arg_max(u.a.user_role, u.seq) AS user_role, arg_max(u.a.is_active, u.seq) AS is_active
    FROM accepted u JOIN created c USING (tenant_id, subject_id) LEFT JOIN deleted d USING (tenant_id, subject_id)
    WHERE u.command = 'update_user' AND u.seq > c.seq AND (d.seq IS NULL OR u.seq < d.seq) GROUP BY ALL
)
SELECT tenant_id, subject_id, c.a.email, coalesce(u.full_name, c.a.full_name) AS full_name,
       coalesce(u.user_role, c.a.user_role, 'user') AS user_role, coalesce(u.is_active, true) AS is_active,
       c.received_at AS created_at, d.received_at AS deleted_at, d.user_id AS deleted_by
FROM created c LEFT JOIN updated u USING (tenant_id, subject_id) LEFT JOIN deleted d USING (tenant_id, subject_id)

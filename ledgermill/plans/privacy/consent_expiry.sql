WITH parsed AS (
    SELECT *, translate(trim(retention_period, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t,
           try_cast(regexp_extract(t, '^([0-9]{1,4})( days?| years?)?$', 1) AS INT) * if(contains(t, 'year'), 365, 1)
               AS retention_days
    FROM consents
)
SELECT consent_id, tenant_id,
       CASE WHEN retention_days IS NOT NULL THEN 'fixed' WHEN t = 'until_withdrawal' THEN t ELSE 'unreadable' END
           AS period_kind,
       retention_days, coalesce(expires_at, given_at + to_days(retention_days)) AS effective_expiry,
       coalesce(effective_expiry < TIMESTAMP '2024-01-31', false) AS is_expired
FROM parsed

WITH ends AS (
    SELECT *, TIMESTAMP '2024-01-31' AS clock, is_trial AND trial_ends_at IS NOT NULL AS trial_governs,
           if(trial_governs, trial_ends_at, subscription_end) AS governing_end,
           NOT trial_governs AND subscription_end IS NOT NULL AND next_billing_date IS NOT NULL AS is_billed
    FROM tenants
)
SELECT tenant_id, plan_name, coalesce(is_trial AND trial_ends_at < clock, false) AS trial_expired,
       CASE WHEN tenant_status != 'active' THEN false WHEN is_trial THEN NOT trial_expired
            ELSE subscription_end IS NULL OR subscription_end > clock END AS subscription_active,
       if(governing_end < clock, 0, (epoch_us(governing_end) - epoch_us(clock)) // 86400000000)::INT AS days_remaining,
       if(is_billed, strftime(next_billing_date, '%d.%m.%Y'), NULL) AS next_bill_on,
       if(is_billed, coalesce(MAP {'starter': 99, 'professional': 299, 'enterprise': 999}[plan_name], 0), NULL)
           AS estimated_cost
FROM ends

-- uses: subscription_state
SELECT plan_name, coalesce(MAP {'starter': 99, 'professional': 299, 'enterprise': 999}[plan_name], 0) AS monthly_price,
       count(*) AS tenant_count, count(*) FILTER (subscription_active) AS active_count,
       active_count * monthly_price AS monthly_revenue, 'TRY' AS currency,
       format('{:,}.00 ₺', monthly_revenue) AS revenue_text
FROM subscription_state GROUP BY plan_name

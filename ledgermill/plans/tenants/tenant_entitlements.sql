WITH listed AS (
    SELECT *, ['trial', 'starter', 'professional', 'enterprise'] AS plans,
           unnest(['basic_integrations', 'webhook_notifications', 'basic_workflows', 'api_access', 'email_support',
                   'advanced_workflows', 'custom_integrations', 'priority_support', 'analytics', 'white_label',
                   'dedicated_support', 'sla', 'custom_development']) AS feature,
           unnest([1, 1, 1, 2, 2, 3, 3, 3, 3, 4, 4, 4, 4]) AS needed
    FROM tenants
)
SELECT tenant_id, feature, plans[needed] AS min_plan, coalesce(list_position(plans, plan_name), 0) >= needed AS in_plan,
       coalesce(list_contains(features, feature), false) AS switched_on, switched_on AND NOT in_plan AS needs_upgrade
FROM listed

-- The allowed purposes and legal bases.
SELECT 'purpose' AS column_name, unnest([
    'marketing', 'analytics', 'customer_service', 'billing', 'product_development', 'security', 'legal_compliance',
    'communication', 'personalization'
]) AS term
UNION ALL
SELECT 'legal_basis', unnest([
    'explicit_consent', 'contract', 'legal_obligation', 'vital_interests', 'public_task', 'legitimate_interests'
])

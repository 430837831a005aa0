-- The distinct ERP calls and the credit that each costs.
SELECT DISTINCT *, if(service_name IN ('login', 'logout'), 0, 0.0125)::DECIMAL(18, 4) AS charge
FROM connector_calls WHERE connector = 'erp'

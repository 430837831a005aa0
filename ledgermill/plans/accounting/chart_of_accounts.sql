-- Each firm's accounts, the oldest row of each key.
SELECT * FROM erp_codes WHERE code_table = 'muh_hesapkart' AND firm_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tenant_id, firm_no, erp_key ORDER BY code_id) = 1

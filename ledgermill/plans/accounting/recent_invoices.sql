WITH parties AS (
    SELECT tenant_id, firm_no, erp_key AS party_key, card_code, title FROM party_cards WHERE is_active
    QUALIFY row_number() OVER (PARTITION BY tenant_id, firm_no, erp_key ORDER BY card_id) = 1
)
SELECT invoice_id, tenant_id, firm_no,
       (row_number() OVER (PARTITION BY tenant_id, firm_no ORDER BY invoice_date DESC, invoice_id))::INT AS row_no,
       card_code, title, invoice_no, invoice_date, total_amount
FROM invoices JOIN parties USING (tenant_id, firm_no, party_key)
WHERE invoice_date >= DATE '2023-07-01'
QUALIFY row_no <= 50

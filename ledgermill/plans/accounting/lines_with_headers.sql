-- The distinct invoice lines that have a header, with the oldest such header.
SELECT l.*, quantity::DECIMAL(38, 4) * unit_price AS net, invoice_id, invoice_no, invoice_date, invoice_kind, party_key
FROM (SELECT DISTINCT * FROM voucher_lines WHERE voucher_type = 'invoice') l
JOIN invoices i ON i.tenant_id = l.tenant_id AND i.firm_no = l.firm_no AND i.erp_key = l.voucher_key
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY invoice_id) = 1

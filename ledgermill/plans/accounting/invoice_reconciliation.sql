-- uses: invoice_totals
SELECT invoice_id, i.tenant_id, coalesce(line_count, 0) AS line_count,
       (total_amount - gross_total)::DECIMAL(38, 4) AS total_diff, (vat_amount - vat_total)::DECIMAL(38, 4) AS vat_diff,
       CASE WHEN t.line_count IS NULL THEN 'no_lines'
            WHEN abs(total_diff) <= 0.01 AND abs(vat_diff) <= 0.01 THEN 'matched' ELSE 'mismatch' END AS verdict
FROM invoices i
LEFT JOIN invoice_totals t ON t.tenant_id = i.tenant_id AND t.firm_no = i.firm_no AND t.voucher_key = i.erp_key

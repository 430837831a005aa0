SELECT tenant_id, firm_no, voucher_key, count(*) AS line_count, sum(coalesce(debit, 0)) AS total_debit,
       sum(coalesce(credit, 0)) AS total_credit, total_debit - total_credit AS difference, difference = 0 AS is_balanced
FROM (SELECT DISTINCT * FROM voucher_lines)
WHERE voucher_type = 'journal' AND firm_no IS NOT NULL AND voucher_key IS NOT NULL
GROUP BY tenant_id, firm_no, voucher_key

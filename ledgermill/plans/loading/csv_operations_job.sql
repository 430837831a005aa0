SELECT tenant_id, period_no, sum(total_amount) AS total_amount_sum, count(invoice_id) AS invoice_id_count,
       max(invoice_date) AS invoice_date_max
FROM invoices WHERE invoice_kind = 'SATIS' AND sync_status = 'synced' GROUP BY ALL

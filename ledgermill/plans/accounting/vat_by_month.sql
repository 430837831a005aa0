-- uses: lines_with_headers
WITH rated AS (
    SELECT *, date_trunc('month', invoice_date)::DATE AS month_start,
           if(vat_code IN ('KDV1', 'KDV8', 'KDV10', 'KDV18', 'KDV20'), vat_code[4:], '0')::INT AS rate
    FROM lines_with_headers
)
SELECT tenant_id, firm_no, month_start, invoice_kind, rate, count(*) AS line_count,
       round(sum(coalesce(net, 0)), 4)::DECIMAL(38, 4) AS net_total,
       round(sum(coalesce(net, 0) * rate * 0.01), 4)::DECIMAL(38, 4) AS vat_total
FROM rated GROUP BY ALL

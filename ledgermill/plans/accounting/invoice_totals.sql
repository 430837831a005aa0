WITH lines AS (
    SELECT DISTINCT *, coalesce(quantity, 0)::DECIMAL(38, 4) * coalesce(unit_price, 0) AS net,
           net * coalesce(vat_rate, 0) * 0.01 AS vat
    FROM voucher_lines WHERE voucher_type = 'invoice' AND firm_no IS NOT NULL AND voucher_key IS NOT NULL
)
SELECT tenant_id, firm_no, voucher_key, count(*) AS line_count,
       count(*) FILTER (quantity IS NULL OR unit_price IS NULL OR vat_rate IS NULL) AS incomplete_lines,
       round(sum(net), 4)::DECIMAL(38, 4) AS net_total, round(sum(vat), 4)::DECIMAL(38, 4) AS vat_total,
       round(sum(net + vat), 4)::DECIMAL(38, 4) AS gross_total
FROM lines GROUP BY ALL

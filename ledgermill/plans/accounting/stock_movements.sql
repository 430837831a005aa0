-- uses: lines_with_headers
WITH months AS (
    SELECT tenant_id, firm_no, stock_key, date_trunc('month', invoice_date)::DATE AS month_start,
           coalesce(sum(quantity) FILTER (invoice_kind = 'ALIS'), 0) AS bought,
           coalesce(sum(quantity) FILTER (invoice_kind = 'SATIS'), 0) AS sold
    FROM lines_with_headers WHERE stock_key IS NOT NULL GROUP BY ALL
), cards AS (
    SELECT tenant_id, firm_no, erp_key AS stock_key, arg_min(card_code, card_id) AS card_code,
           arg_min(title, card_id) AS title
    FROM stock_cards GROUP BY ALL
)
SELECT m.*, sum(bought - sold) OVER (PARTITION BY tenant_id, firm_no, stock_key ORDER BY month_start) AS balance,
       card_code, title
FROM months m LEFT JOIN cards USING (tenant_id, firm_no, stock_key)

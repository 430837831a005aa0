SELECT card_id, tenant_id, (row_number() OVER listing - 1) // 100 * 100 AS page_offset,
       ((row_number() OVER listing - 1) % 100 + 1)::INT AS row_no, count(*) OVER (PARTITION BY tenant_id) AS total,
       erp_key, card_code, title, tax_number, tax_office, last_sync_at
FROM party_cards WHERE sync_status = 'synced' AND firm_no = 1 AND card_kind = 'AL' AND is_active
WINDOW listing AS (PARTITION BY tenant_id ORDER BY card_code, card_id)

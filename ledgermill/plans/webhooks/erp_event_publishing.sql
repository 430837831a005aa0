-- uses: landed_replies
WITH calls AS (
    FROM landed_replies WHERE connector = 'erp'
), pages AS (
    SELECT *, bool_or(is_good) OVER (PARTITION BY tenant_id, run_id, service_name, coalesce(page_offset, 0)) AS fetched
    FROM calls WHERE ends_with(service_name, '_listele') AND run_id IS NOT NULL
), raised AS (
    SELECT call_id, tenant_id, called_at, CASE service_name
               WHEN 'scf_carikart_ekle' THEN 'dia.cari.created' WHEN 'scf_carikart_guncelle' THEN 'dia.cari.updated'
               WHEN 'scf_stokkart_ekle' THEN 'dia.stok.created' WHEN 'scf_faturafisi_ekle' THEN 'dia.fatura.created'
           END AS event_name,
           try_cast(nullif(regexp_extract(body ->> '$.data._key', '^-?[0-9]+$'), '') AS BIGINT) AS erp_key,
           NULL::BIGINT AS run_id
    FROM calls WHERE is_good AND event_name IS NOT NULL
    UNION ALL
    SELECT call_id, tenant_id, called_at, 'dia.session.expired', NULL, NULL FROM calls WHERE reply_code = '419'
    UNION ALL
    SELECT call_id, tenant_id, called_at,
           if(bool_and(fetched) OVER (PARTITION BY tenant_id, run_id), 'dia.sync.completed', 'dia.sync.failed'),
           NULL, run_id
    FROM pages QUALIFY row_number() OVER (PARTITION BY tenant_id, run_id ORDER BY called_at DESC, call_id DESC) = 1
)
SELECT call_id, event_name, tenant_id, called_at AS occurred_at, erp_key, run_id,
       json_object(
           'event', event_name, 'timestamp', replace(called_at::VARCHAR, ' ', 'T'), 'tenant_id', tenant_id,
           'source', 'dia_integration',
           'data', json_merge_patch('{}', json_object('erp_key', erp_key, 'run_id', run_id))
       )::VARCHAR AS payload
FROM raised

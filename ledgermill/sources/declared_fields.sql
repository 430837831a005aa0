-- The record schema of every list service. For texts, size is the greatest length.
WITH fields(entities, field_name, kind, is_required, size, allowed) AS (VALUES
    (['party', 'stock', 'invoice'], '_key', 'bigint', false, NULL, NULL),
    (['party', 'stock', 'invoice'], '_level1', 'int', false, NULL, NULL),
    (['party', 'stock', 'invoice'], '_level2', 'int', false, NULL, NULL),
    (['party', 'stock', 'invoice'], '_cdate', 'time', false, NULL, NULL),
    (['party', 'stock', 'invoice'], '_user', 'text', false, 50, NULL),
    (['party', 'stock', 'code'], 'aktif', 'flag', false, NULL, NULL),
    (['party'], 'carikartkodu', 'text', true, 50, NULL),
    (['party'], 'unvan', 'text', true, 250, NULL),
    (['party'], 'carikarttipi', 'text', true, NULL, ['AL', 'SAT', 'ALSAT']),
    (['party'], 'verginumarasi', 'text', false, 50, NULL),
    (['party'], 'vergidairesi', 'text', false, 100, NULL),
    (['party'], '_key_sis_bolge', 'bigint', false, NULL, NULL),
    (['party'], '_key_sis_temsilci', 'bigint', false, NULL, NULL),
    (['stock'], 'stokkartkodu', 'text', true, 50, NULL),
    (['stock'], 'stokkartadi', 'text', true, 250, NULL),
    (['stock'], 'stokkarttipi', 'text', true, NULL, ['MALZEME', 'HIZMET', 'SABIT_KIYMET']),
    (['stock'], '_key_sis_stokgrubu', 'bigint', false, NULL, NULL),
    (['stock'], '_key_sis_birim', 'bigint', false, NULL, NULL),
    (['stock'], 'kdvorani', 'amount', false, NULL, NULL),
    (['stock'], 'satisfiyati', 'amount', false, NULL, NULL),
    (['invoice'], 'faturafisnumarasi', 'text', true, 50, NULL),
    (['invoice'], 'faturafistarihi', 'date', true, NULL, NULL),
    (['invoice'], '_key_scf_carikart', 'bigint', true, NULL, NULL),
    (['invoice'], 'toplamtutar', 'amount', true, NULL, NULL),
    (['invoice'], 'kdvtoplami', 'amount', true, NULL, NULL),
    (['invoice'], 'faturatipi', 'text', true, NULL, ['ALIS', 'SATIS']),
    (['code'], '_key', 'bigint', true, NULL, NULL),
    (['code'], '_level1', 'int', true, NULL, NULL),
    (['code'], 'kod', 'text', true, NULL, NULL),
    (['code'], 'ad', 'text', true, NULL, NULL)
), services(entity, service_name) AS (VALUES
    ('party', 'scf_carikart_listele'), ('stock', 'scf_stokkart_listele'), ('invoice', 'scf_faturafisi_listele'),
    ('code', 'sis_stokgrubu_listele'), ('code', 'sis_birim_listele'), ('code', 'sis_bolge_listele'),
    ('code', 'sis_temsilci_listele'), ('code', 'sis_ozelkod1_listele'), ('code', 'sis_ozelkod2_listele')
)
SELECT * FROM (SELECT unnest(entities) AS entity, * EXCLUDE (entities) FROM fields) JOIN services USING (entity)

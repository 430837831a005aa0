WITH RECURSIVE cleaned AS (
    SELECT card_id, tenant_id, regexp_replace(regexp_replace(tax_number, '^VD:', ''), '[ \t-\r-]', '', 'g') AS tax,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mail
    FROM party_cards
), tags AS (
    SELECT card_id, tenant_id, 'tax ' || tax AS tag FROM cleaned WHERE regexp_full_match(tax, '[0-9]{10,11}')
    UNION ALL SELECT card_id, tenant_id, 'mail ' || mail FROM cleaned WHERE contains(mail, '@')
), hubs AS (
    SELECT card_id, min(card_id) OVER (PARTITION BY tenant_id, tag) AS hub FROM tags
), links AS (
    SELECT card_id AS a, hub AS b FROM hubs UNION SELECT hub, card_id FROM hubs
), reached(origin, card_id) AS (
    SELECT card_id, card_id FROM party_cards ANTI JOIN (FROM hubs WHERE hub < card_id) USING (card_id)
    UNION SELECT origin, b FROM reached JOIN links ON a = card_id WHERE b > origin
), labelled AS (
    SELECT card_id, min(origin) AS cluster_id FROM reached GROUP BY 1
)
SELECT card_id, tenant_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM party_cards JOIN labelled USING (card_id)

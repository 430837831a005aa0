WITH tried AS (
    SELECT *, unnest(['İnş', 'IŞIK', '%50_']) AS search_term, unnest(['inş', 'ışık', '%50_']) AS needle
    FROM party_cards WHERE sync_status = 'synced'
), matched AS (
    SELECT *, contains(lower(translate(title, 'İI', 'iı')), needle) AS in_title,
           contains(lower(translate(card_code, 'İI', 'iı')), needle) AS in_code
    FROM tried
)
SELECT search_term, card_id, tenant_id, card_code, title,
       CASE WHEN in_title AND in_code THEN 'both' WHEN in_title THEN 'title' ELSE 'code' END AS matched_in
FROM matched WHERE in_title OR in_code

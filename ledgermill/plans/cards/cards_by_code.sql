-- uses: requested_cards
SELECT request_id, entry_no, card_code, count(card_id) > 0 AS found, count(card_id) AS matches, min(card_id) AS card_id,
       arg_min(c.title, card_id) AS title, arg_min(c.card_kind, card_id) AS card_kind
FROM requested_cards LEFT JOIN party_cards c USING (tenant_id, card_code)
WHERE command = 'get_cards' GROUP BY request_id, entry_no, card_code

-- uses: valid_parties
WITH pairs AS (
    SELECT card_id, coalesce(c.updated_at > i.changed_at, false) AS stored_is_newer,
           [c.card_code, c.title, c.card_kind, c.tax_number] AS ours,
           [i.card_code, i.title, i.card_kind, i.tax_number] AS theirs
    FROM party_cards c JOIN valid_parties i USING (tenant_id, firm_no, erp_key) WHERE is_latest
), resolved AS (
    SELECT *, unnest(['last_write_wins', 'skip', 'manual_review']) AS strategy,
           unnest(['replaced', 'kept', 'review']) AS resolution, unnest([theirs, ours, ours]) AS shown
    FROM pairs WHERE ours IS DISTINCT FROM theirs
)
SELECT strategy, card_id, resolution, shown[1] AS card_code, shown[2] AS title, shown[3] AS card_kind,
       shown[4] AS tax_number, stored_is_newer
FROM resolved

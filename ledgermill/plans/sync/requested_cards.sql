-- One row per card named in a request. is_whole says whether it may be stored.
-- uses: distinct_requests
SELECT *, coalesce(length(card_code) <= 50 AND length(title) <= 250 AND card_kind IN ('AL', 'SAT', 'ALSAT'), false)
           AS is_whole
FROM (
    SELECT request_id, seq, command, tenant_id, card_args.firm_no, coalesce(card_args.period_no, 1) AS period_no,
           card_args.operation, generate_subscripts(card_args.cards, 1)::INT AS entry_no,
           unnest(card_args.cards, recursive := true)
    FROM distinct_requests
)

-- uses: distinct_requests
SELECT audit_id, NULL::BIGINT AS request_id, tenant_id, user_id, event_type, table_name, data_category, legal_basis,
       purpose, NULL::INT AS record_count, created_at
FROM audit_log
UNION ALL
SELECT NULL, request_id, tenant_id, user_id, if(command = 'get_cards', 'READ', upper(card_args.operation)),
       'party_cards', 'business_erp', 'legitimate_interests', 'business_integration',
       coalesce(len(card_args.cards), 0)::INT, received_at
FROM distinct_requests
WHERE command = 'get_cards' OR (command = 'change_cards' AND card_args.operation IN ('create', 'update', 'delete'))

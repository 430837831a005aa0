-- The events that a webhook can subscribe to.
SELECT unnest([
    'user.created', 'user.updated', 'user.deleted', 'tenant.updated', 'subscription.upgraded',
    'integration.configured', 'sms.sent', 'sms.delivered', 'whatsapp.sent', 'whatsapp.delivered',
    'kvkk.consent_given', 'kvkk.consent_withdrawn', 'kvkk.data_exported', 'kvkk.data_anonymized'
]) AS event_name

"""The allowed values of the service's enumerated columns."""

# Buyer, seller, both.
PARTY_KINDS = ("AL", "SAT", "ALSAT")
# Goods, service, fixed asset.
STOCK_KINDS = ("MALZEME", "HIZMET", "SABIT_KIYMET")
# Purchase, sale.
INVOICE_KINDS = ("ALIS", "SATIS")
SYNC_STATES = ("pending", "synced", "error")
# The ERP's default fiscal period.
DEFAULT_PERIOD = 1
# Placeholder used in reports for ERP calls without a module.
UNKNOWN_MODULE = "UNKNOWN"

# The ERP's tables of stock groups, units, regions, sales reps and special codes, and its chart of accounts.
GROUP_TABLE = "sis_stokgrubu"
UNIT_TABLE = "sis_birim"
REGION_TABLE = "sis_bolge"
CODE_TABLES = (
    GROUP_TABLE,
    UNIT_TABLE,
    REGION_TABLE,
    "sis_temsilci",
    "sis_ozelkod1",
    "sis_ozelkod2",
)
ACCOUNT_TABLE = "muh_hesapkart"

# Subscription plans, lowest tier first.
PLANS = ("trial", "starter", "professional", "enterprise")
USER_ROLES = ("admin", "user", "viewer")
CHANNELS = ("sms", "whatsapp")

# Purposes and legal bases for processing personal data.
PURPOSES = (
    "marketing",
    "analytics",
    "customer_service",
    "billing",
    "product_development",
    "security",
    "legal_compliance",
    "communication",
    "personalization",
)
LEGAL_BASES = (
    "explicit_consent",
    "contract",
    "legal_obligation",
    "vital_interests",
    "public_task",
    "legitimate_interests",
)

# Events a webhook can subscribe to.
BUSINESS_EVENTS = (
    "user.created",
    "user.updated",
    "user.deleted",
    "tenant.updated",
    "subscription.upgraded",
    "integration.configured",
    "sms.sent",
    "sms.delivered",
    "whatsapp.sent",
    "whatsapp.delivered",
    "kvkk.consent_given",
    "kvkk.consent_withdrawn",
    "kvkk.data_exported",
    "kvkk.data_anonymized",
)
# Internal service events.
USAGE_EVENT = "usage.recorded"
DELIVERY_EVENT = "delivery.report"
HEALTH_EVENT = "health.checked"
TOPIC_EVENTS = (USAGE_EVENT, DELIVERY_EVENT, HEALTH_EVENT, *BUSINESS_EVENTS)

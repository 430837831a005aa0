"""Record schemas for the ERP list services, with the rules for casting and validating their fields."""

from dataclasses import dataclass

from ledgermill.vocabulary import CODE_TABLES, INVOICE_KINDS, PARTY_KINDS, STOCK_KINDS

LIST_SUFFIX = "_listele"

TEXT = "string"
SMALL_WHOLE = "int"
WHOLE = "bigint"
AMOUNT = "decimal(18,4)"
FLAG = "boolean"
DATE = "date"
TIME = "timestamp_ntz"

# Required format of each type, quoted or not. A plain cast would also accept whitespace, exponents and "yes".
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TYPE_PATTERNS = {
    SMALL_WHOLE: "-?[0-9]+",
    WHOLE: "-?[0-9]+",
    AMOUNT: r"-?[0-9]+(\.[0-9]+)?",
    FLAG: "true|false|1|0",
    DATE: _DATE_PATTERN,
    TIME: _DATE_PATTERN + "T[0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def safe_cast_sql(expr: str, sql_type: str) -> str:
    """Build SQL that casts the string expression ``expr`` to ``sql_type``; null if malformed or out of range."""
    if sql_type == TEXT:
        return expr
    return rf"if({expr} RLIKE r'\A({TYPE_PATTERNS[sql_type]})\z', try_cast({expr} AS {sql_type}), NULL)"


@dataclass(frozen=True)
class Field:
    """A source field and its target column, if any. ``default`` is a raw string, cast like any source value."""

    name: str
    column: str | None
    sql_type: str = TEXT
    required: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    default: str | None = None

    def value_sql(self, record_col: str) -> str:
        """Build SQL that extracts and casts this field from ``record_col``, a struct of strings."""
        expr = f"{record_col}.{self.name}"
        return safe_cast_sql(
            expr if self.default is None else f"coalesce({expr}, '{self.default}')",
            self.sql_type,
        )

    def fault_sql(self, record_col: str) -> str:
        """Build SQL returning "<field>:<reason>" if validation fails, else null. The typed column must be in scope."""
        expr = f"{record_col}.{self.name}"
        rules = {}
        if self.required:
            rules["missing"] = f"{expr} IS NULL"
        if self.max_length is not None:
            rules["too_long"] = f"length({expr}) > {self.max_length}"
        if self.allowed:
            rules["bad_value"] = f"{expr} NOT IN ({', '.join(map(repr, self.allowed))})"
        if self.sql_type != TEXT:
            rules["bad_type"] = f"{expr} IS NOT NULL AND {self.column} IS NULL"
        branches = " ".join(
            f"WHEN {condition} THEN '{self.name}:{reason}'"
            for reason, condition in rules.items()
        )
        return f"CASE {branches} END" if rules else "NULL"


@dataclass(frozen=True)
class Entity:
    """An ERP record type: its list services, fields, target table and key columns.

    ``log_prefix`` separates the log tables of jobs that extract different records from the same calls.
    """

    table: str
    services: tuple[str, ...]
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ("tenant_id", "firm_no", "erp_key")
    log_prefix: str = ""

    @property
    def columns(self) -> list[str]:
        """The target columns populated from a record, key columns first."""
        return list(
            dict.fromkeys(
                [*self.key, *(field.column for field in self.fields if field.column)]
            )
        )

    @property
    def reply_log(self) -> str:
        """Name of the table that logs synced replies, including failed ones."""
        return f"{self.log_prefix}{self.table}_replies"

    @property
    def quarantine(self) -> str:
        """Name of the table that holds rejected records."""
        return f"{self.log_prefix}{self.table}_rejects"

    @property
    def action_log(self) -> str:
        """Name of the table that logs the ids upserted by the latest sync."""
        return f"{self.log_prefix}{self.table}_actions"


_SYSTEM_FIELDS = (
    Field("_key", "erp_key", WHOLE),
    Field("_level1", "firm_no", SMALL_WHOLE),
    Field("_level2", "period_no", SMALL_WHOLE),
    Field("_cdate", "changed_at", TIME),
    Field("_user", None, max_length=50),
)
_ACTIVE_FIELD = Field("aktif", "is_active", FLAG, default="true")

PARTY = Entity(
    "party_cards",
    ("scf_carikart_listele",),
    (
        *_SYSTEM_FIELDS,
        Field("carikartkodu", "card_code", required=True, max_length=50),
        Field("unvan", "title", required=True, max_length=250),
        Field("carikarttipi", "card_kind", required=True, allowed=PARTY_KINDS),
        Field("verginumarasi", "tax_number", max_length=50),
        Field("vergidairesi", "tax_office", max_length=100),
        Field("_key_sis_bolge", "region_key", WHOLE),
        Field("_key_sis_temsilci", "rep_key", WHOLE),
        _ACTIVE_FIELD,
    ),
)
STOCK = Entity(
    "stock_cards",
    ("scf_stokkart_listele",),
    (
        *_SYSTEM_FIELDS,
        Field("stokkartkodu", "card_code", required=True, max_length=50),
        Field("stokkartadi", "title", required=True, max_length=250),
        Field("stokkarttipi", "card_kind", required=True, allowed=STOCK_KINDS),
        Field("_key_sis_stokgrubu", "group_key", WHOLE),
        Field("_key_sis_birim", "unit_key", WHOLE),
        Field("kdvorani", "vat_rate", AMOUNT, default="0"),
        Field("satisfiyati", "sale_price", AMOUNT, default="0"),
        _ACTIVE_FIELD,
    ),
)
INVOICE = Entity(
    "invoices",
    ("scf_faturafisi_listele",),
    (
        *_SYSTEM_FIELDS,
        Field("faturafisnumarasi", "invoice_no", required=True, max_length=50),
        Field("faturafistarihi", "invoice_date", DATE, required=True),
        Field("_key_scf_carikart", "party_key", WHOLE, required=True),
        Field("toplamtutar", "total_amount", AMOUNT, required=True),
        Field("kdvtoplami", "vat_amount", AMOUNT, required=True),
        Field("faturatipi", "invoice_kind", required=True, allowed=INVOICE_KINDS),
    ),
)
CODE = Entity(
    "erp_codes",
    tuple(table + LIST_SUFFIX for table in CODE_TABLES),
    (
        Field("_key", "erp_key", WHOLE, required=True),
        Field("_level1", "firm_no", SMALL_WHOLE, required=True),
        Field("kod", "code", required=True),
        Field("ad", "title", required=True),
        _ACTIVE_FIELD,
    ),
    key=("tenant_id", "code_table", "firm_no", "erp_key"),
)

MODULES = {"party": PARTY, "stock": STOCK, "invoice": INVOICE}

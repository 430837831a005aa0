"""Balance sheets and income statements."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermill.functions.logic import map_value
from ledgermill.functions.money import cast_to_total
from ledgermill.operators.hierarchy import resolve_roots
from ledgermill.operators.keyed import first_per_key, lookup_join, union_by_name
from ledgermill.plans.accounting.journal import build_chart_of_accounts
from ledgermill.plans.accounting.lines import get_journal_lines
from ledgermill.session import checkpoint
from ledgermill.sources.schemas import FIRM_KEY, VOUCHER_KEY
from ledgermill.sources.warehouse import Tables
from ledgermill.vocabulary import DEFAULT_PERIOD

LIABILITIES_AND_EQUITY = "liabilities_and_equity"
UNCLASSIFIED = "unclassified"
# Maps ERP account kinds to statement sections.
SECTIONS = {
    "AKTIF": "assets",
    "PASIF": LIABILITIES_AND_EQUITY,
    "GELIR": "revenue",
    "GIDER": "expenses",
}

_STATEMENT_LINE_KEY = (*FIRM_KEY, "section", "account_key")
_ON_INCOME_STATEMENT = "section IN ('revenue', 'expenses')"

# Summary lines per statement, as (section, title, SQL expression summed over account lines). Movements and
# closing balances are debit minus credit. Earnings that haven't been closed into an account yet are part of equity.
_SUMMARY_LINES = {
    "income_statement": (
        ("revenue", "Total revenue", "if(section = 'revenue', -movement, 0)"),
        ("expenses", "Total expenses", "if(section = 'expenses', movement, 0)"),
        ("result", "Net income", f"if({_ON_INCOME_STATEMENT}, -movement, 0)"),
    ),
    "balance_sheet": (
        ("assets", "Total assets", "if(section = 'assets', closing, 0)"),
        (
            LIABILITIES_AND_EQUITY,
            "Accumulated earnings",
            f"if({_ON_INCOME_STATEMENT}, -closing, 0)",
        ),
        (
            LIABILITIES_AND_EQUITY,
            "Total liabilities and equity",
            f"if(section = '{LIABILITIES_AND_EQUITY}' OR {_ON_INCOME_STATEMENT}, -closing, 0)",
        ),
        (
            UNCLASSIFIED,
            "Total unclassified",
            f"if(section = '{UNCLASSIFIED}', closing, 0)",
        ),
        ("check", "Unbalanced postings", "closing"),
    ),
}


def compute_main_account_movements(chart: DataFrame, postings: DataFrame) -> DataFrame:
    """Sum debit minus credit per firm, period, section and main account (the root of the posted account).

    An account's section comes from its own kind, falling back to its root's kind. An account with a broken parent
    chain is its own main account. Postings to unknown accounts are grouped into one unclassified line.
    """
    resolved_accounts = resolve_roots(
        chart.select(*FIRM_KEY, "node", "parent", "account_kind"),
        FIRM_KEY,
        with_paths=False,
    )
    root_kinds = chart.selectExpr(
        *FIRM_KEY, "node AS root", "account_kind AS root_kind"
    )
    main_account_lookup = lookup_join(
        resolved_accounts, root_kinds, [*FIRM_KEY, "root"]
    ).selectExpr(
        *FIRM_KEY,
        "node",
        "coalesce(root, node) AS account_key",
        "coalesce(account_kind, root_kind) AS kind",
    )
    account_movements = postings.groupBy(*FIRM_KEY, "period_no", "node").agg(
        F.expr("sum(debit - credit) AS movement")
    )
    return (
        lookup_join(account_movements, main_account_lookup, [*FIRM_KEY, "node"])
        .withColumn("section", map_value("kind", SECTIONS, UNCLASSIFIED))
        .groupBy(*_STATEMENT_LINE_KEY, "period_no")
        .agg(F.sum("movement").alias("movement"))
    )


def carry_forward_balances(movements: DataFrame) -> DataFrame:
    """Compute each statement line's ``closing`` balance for all of its firm's periods from its first posting onward.

    Each window partition contains only one row per period.
    """
    first_periods = movements.groupBy(*_STATEMENT_LINE_KEY).agg(
        F.min("period_no").alias("opened")
    )
    later_periods = (
        lookup_join(
            first_periods,
            movements.select(*FIRM_KEY, "period_no").distinct(),
            FIRM_KEY,
            "inner",
        )
        .filter("period_no > opened")
        .selectExpr(*_STATEMENT_LINE_KEY, "period_no", "0 AS movement")
    )
    return (
        union_by_name([movements, later_periods])
        .groupBy(*_STATEMENT_LINE_KEY, "period_no")
        .agg(F.sum("movement").alias("movement"))
        .withColumn(
            "closing",
            F.sum("movement").over(
                Window.partitionBy(*_STATEMENT_LINE_KEY).orderBy("period_no")
            ),
        )
    )


def build_statements(erp_codes: DataFrame, postings: DataFrame) -> DataFrame:
    """Build a balance sheet and an income statement for every firm and period with postings.

    Each statement has one line per main account, plus totals. ``postings`` must include the firm key, a
    ``period_no`` of any orderable type, the account key as ``node``, ``debit`` and ``credit``.
    """
    chart, _ = checkpoint(
        build_chart_of_accounts(erp_codes, "code", "title", "account_kind")
    )
    movements, _ = checkpoint(compute_main_account_movements(chart, postings))
    balances = carry_forward_balances(movements)

    account_names = chart.selectExpr(
        *FIRM_KEY, "node AS account_key", "code AS account_code", "title"
    )
    sign = f"if(section IN ('revenue', '{LIABILITIES_AND_EQUITY}'), -1, 1)"
    account_lines = lookup_join(
        balances, account_names, [*FIRM_KEY, "account_key"]
    ).selectExpr(
        *FIRM_KEY,
        "period_no",
        f"if({_ON_INCOME_STATEMENT}, 'income_statement', 'balance_sheet') AS statement",
        "section",
        "'account' AS line_kind",
        "account_key",
        "account_code",
        "title",
        f"{sign} * if({_ON_INCOME_STATEMENT}, movement, closing) AS amount",
    )
    totals_sql = ", ".join(
        f"struct('{statement}' AS statement, '{section}' AS section, '{title}' AS title, sum({amount}) AS amount)"
        for statement, lines in _SUMMARY_LINES.items()
        for section, title, amount in lines
    )
    total_lines = (
        balances.groupBy(*FIRM_KEY, "period_no")
        .agg(F.expr(f"array({totals_sql}) AS lines"))
        .selectExpr(*FIRM_KEY, "period_no", "'total' AS line_kind", "inline(lines)")
    )
    return union_by_name([account_lines, total_lines]).withColumn(
        "amount", cast_to_total("amount")
    )


def financial_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce a balance sheet and an income statement for every firm and period.

    The income statement covers a single period, while the balance sheet is cumulative to the period end. Amounts
    are positive on the account's normal balance side. All postings are included: assets plus unclassified always
    equal liabilities and equity plus unbalanced postings. Lines with a null period default to the first period.
    """
    tables = Tables(spark, data_dir)
    columns = [
        f"coalesce(period_no, {DEFAULT_PERIOD}) AS period_no",
        "account_key AS node",
    ]
    return build_statements(
        tables.read("erp_codes"),
        get_journal_lines(tables.read("voucher_lines"), *columns),
    )


def build_monthly_postings(
    journal_entries: DataFrame, voucher_lines: DataFrame
) -> DataFrame:
    """Combine opening balances and journal lines into postings with a sortable monthly period.

    Opening balances sort first, then lines by the month of their oldest header, then lines without a header.
    """

    def build_period_expr(stage: str, month: str = "date(NULL)") -> str:
        return f"named_struct('stage', {stage}, 'month', {month}) AS period_no"

    amount_exprs = ["coalesce(debit, 0) AS debit", "coalesce(credit, 0) AS credit"]
    opening_balances = journal_entries.filter(
        "is_opening AND firm_no IS NOT NULL"
    ).withColumnRenamed("account_key", "node")
    headers = journal_entries.filter("NOT is_opening").select(
        *VOUCHER_KEY, "entry_id", "entry_date"
    )
    lines = get_journal_lines(voucher_lines, "voucher_key", "account_key AS node")
    lines_with_dates = lookup_join(
        lines, first_per_key(headers, VOUCHER_KEY, ["entry_id"]), VOUCHER_KEY
    )
    monthly_period_expr = build_period_expr(
        "if(entry_date IS NULL, 3, 2)", "trunc(entry_date, 'month')"
    )
    sources = (
        (opening_balances, build_period_expr("1")),
        (lines_with_dates, monthly_period_expr),
    )
    return union_by_name(
        df.selectExpr(*FIRM_KEY, period_expr, "node", *amount_exprs)
        for df, period_expr in sources
    )


def monthly_financial_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce both statements for every firm and calendar month with postings, starting from its opening balances.

    Statement lines are the same as in ``financial_statements``. ``stage`` is opening, month, or undated. Journal
    lines without a header are undated and sort last, so the final balance sheet includes all postings.
    """
    tables = Tables(spark, data_dir)
    postings = build_monthly_postings(
        tables.read("journal_entries"), tables.read("voucher_lines")
    )
    return build_statements(tables.read("erp_codes"), postings).selectExpr(
        *FIRM_KEY,
        "elt(period_no.stage, 'opening', 'month', 'undated') AS stage",
        "period_no.month",
        "* EXCEPT (tenant_id, firm_no, period_no)",
    )

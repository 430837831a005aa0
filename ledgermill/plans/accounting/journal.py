"""General ledger reports: journal checks, the chart of accounts and the trial balance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.money import cast_to_total, total_or_zero
from ledgermill.operators.hierarchy import sum_subtrees, resolve_roots
from ledgermill.operators.keyed import first_per_key
from ledgermill.plans.accounting.lines import get_journal_lines
from ledgermill.session import checkpoint
from ledgermill.sources.schemas import FIRM_KEY, VOUCHER_KEY
from ledgermill.sources.warehouse import Tables, read_table
from ledgermill.vocabulary import ACCOUNT_TABLE


def compute_entry_balances(voucher_lines: DataFrame) -> DataFrame:
    """Compute total debits, total credits and their difference per journal entry."""
    return (
        get_journal_lines(
            voucher_lines.filter("voucher_key IS NOT NULL"), "voucher_key"
        )
        .groupBy(*VOUCHER_KEY)
        .agg(
            F.count("*").alias("line_count"),
            cast_to_total(F.sum("debit")).alias("total_debit"),
            cast_to_total(F.sum("credit")).alias("total_credit"),
            cast_to_total(F.expr("sum(debit) - sum(credit)")).alias("difference"),
            F.expr("sum(debit) = sum(credit) AS is_balanced"),
        )
    )


def journal_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that debits equal credits in every journal entry."""
    return compute_entry_balances(read_table(spark, data_dir, "voucher_lines"))


def build_chart_of_accounts(erp_codes: DataFrame, *columns: str) -> DataFrame:
    """Return each firm's accounts as a ``node``/``parent`` adjacency list, keeping the oldest row per key."""
    accounts = erp_codes.filter(F.col("code_table") == ACCOUNT_TABLE).filter(
        "firm_no IS NOT NULL"
    )
    nodes = accounts.selectExpr(
        *FIRM_KEY, "erp_key AS node", "parent_key AS parent", "code_id", *columns
    )
    return first_per_key(nodes, [*FIRM_KEY, "node"], ["code_id"])


def account_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account's root, depth and path in the chart of accounts, and flag broken parent chains."""
    chart, _ = checkpoint(
        build_chart_of_accounts(read_table(spark, data_dir, "erp_codes"))
    )
    return resolve_roots(chart, FIRM_KEY).selectExpr(
        "code_id",
        *FIRM_KEY,
        "node AS erp_key",
        "status AS tree_status",
        "root AS root_key",
        "depth",
        "path AS key_path",
    )


def compute_trial_balance(erp_codes: DataFrame, voucher_lines: DataFrame) -> DataFrame:
    """Sum each account's direct postings and the postings of its entire subtree."""
    account_totals = (
        get_journal_lines(voucher_lines, "account_key AS node")
        .groupBy(*FIRM_KEY, "node")
        .agg(F.sum("debit").alias("debit"), F.sum("credit").alias("credit"))
    )
    accounts, _ = checkpoint(
        build_chart_of_accounts(erp_codes)
        .join(account_totals, [*FIRM_KEY, "node"], "left")
        .withColumns(
            {
                "debit": total_or_zero("debit"),
                "credit": total_or_zero("credit"),
                "size": F.expr("1L"),
            }
        )
    )
    return sum_subtrees(accounts, FIRM_KEY, ["size", "debit", "credit"]).selectExpr(
        "code_id",
        *FIRM_KEY,
        "node AS erp_key",
        "debit AS own_debit",
        "credit AS own_credit",
        "total_size AS subtree_size",
        "total_debit",
        "total_credit",
        "total_debit - total_credit AS balance",
    )


def account_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trial balance by rolling up each account's postings to all its ancestors."""
    tables = Tables(spark, data_dir)
    return compute_trial_balance(tables.read("erp_codes"), tables.read("voucher_lines"))

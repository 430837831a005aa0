"""Readers for the request and call logs.

Logs have at-least-once delivery, and rows with the same id are exact duplicates. Each reader selects the
requested columns before deduplicating, so that only those columns are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.logic import ColumnOrName

REQUEST_ORDER = ("received_at", "request_id")
CALL_ORDER = ("called_at", "call_id")


def get_command_requests(
    api_requests: DataFrame, commands: str | tuple[str, ...], *columns: ColumnOrName
) -> DataFrame:
    """Return deduplicated requests for ``commands``, with their id, timestamp, tenant and ``columns``."""
    requests = api_requests.filter(
        F.col("command").isin(
            [commands] if isinstance(commands, str) else list(commands)
        )
    )
    return requests.select(
        "request_id", "received_at", "tenant_id", *columns
    ).distinct()


def get_first_requests(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the earliest request per key as ``first_request_id``. It takes precedence when requests conflict."""
    return requests.groupBy(*keys).agg(
        F.min_by("request_id", F.struct(*REQUEST_ORDER)).alias("first_request_id")
    )


def get_connector_calls(
    connector_calls: DataFrame, connector: str, *columns: ColumnOrName
) -> DataFrame:
    """Return deduplicated calls for ``connector``, with their id, tenant and ``columns``."""
    calls = connector_calls.filter(F.col("connector") == connector)
    return calls.select("call_id", "tenant_id", *columns).distinct()

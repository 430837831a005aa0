"""Parse the message gateway's plain-text responses: "00 <value>" on success, otherwise an error code."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.functions.logic import ColumnOrName, column, is_true

SUCCESS_CODE = "00"


def is_accepted(reply: ColumnOrName) -> Column:
    """Return true if the gateway accepted the request, and false for error or null responses."""
    return is_true(column(reply).startswith(SUCCESS_CODE))


def extract_response_value(reply: ColumnOrName) -> Column:
    """Extract the provider message id or balance that follows the status code, or null if absent."""
    return F.get(F.split(reply, " ", 3), 1)

"""Registry of jobs by name, used by the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgermill import streaming
from ledgermill.plans import (
    accounting,
    cards,
    loading,
    messaging,
    monitoring,
    privacy,
    quality,
    sync,
    tenants,
    usage,
    webhooks,
)

JOB_MODULES = (
    loading,
    sync,
    quality,
    cards,
    accounting,
    privacy,
    tenants,
    usage,
    messaging,
    webhooks,
    monitoring,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}

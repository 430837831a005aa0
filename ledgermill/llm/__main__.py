"""Command-line interface: ``python -m ledgermill.llm <query> <data_dir> [options]``."""

from ledgermill.cli import main
from ledgermill.llm import queries

main(jobs={name: getattr(queries, name) for name in queries.__all__})

"""Readers, writers, declared schemas and validating loaders."""

from marketlens.sources.csv_import import import_csv
from marketlens.sources.loaders import (
    Loaded,
    load_accounts,
    load_price_history,
    load_registrations,
    load_survey,
    registration_load_report,
)
from marketlens.sources.tables import (
    SCHEMAS,
    SURVEY_ATTRIBUTES,
    read_table,
    table_path,
    write_csv,
    write_table,
)

__all__ = [
    "Loaded", "SCHEMAS", "SURVEY_ATTRIBUTES", "import_csv", "load_accounts", "load_price_history",
    "load_registrations", "load_survey", "read_table", "registration_load_report",
    "table_path", "write_csv", "write_table",
]

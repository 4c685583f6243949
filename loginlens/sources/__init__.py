"""Typed readers for the raw tables and writers for folders and report files."""

from loginlens.sources.tables import (
    ASN_REGISTRY_SCHEMA, LOGIN_ATTEMPTS_SCHEMA, LOGIN_TEXT_COLUMNS, TEXT_LINES_SCHEMA,
    check_columns, read_asn_registry, read_login_attempts, read_text_lines, table_path,
)
from loginlens.sources.files import (
    export_single_csv, read_csv_folder, read_single_csv, write_csv_folder, write_spread,
)

__all__ = [
    "ASN_REGISTRY_SCHEMA", "LOGIN_ATTEMPTS_SCHEMA", "LOGIN_TEXT_COLUMNS", "TEXT_LINES_SCHEMA",
    "check_columns", "read_asn_registry", "read_login_attempts", "read_text_lines", "table_path",
    "export_single_csv", "read_csv_folder", "read_single_csv", "write_csv_folder", "write_spread",
]

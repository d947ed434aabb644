"""Declared-schema scans, JDBC connectors and stage tables."""

from tessera.sources.schemas import HOUSE_SALES_SCHEMA, PATIENT_RECORDS_SCHEMA, PATIENT_SCORES_SCHEMA
from tessera.sources.scans import csv_export, csv_scan, exact_csv_scan, jdbc_scan, jdbc_write, read_table
from tessera.sources.stage import current_version, new_version, read_stage_table, replace_table, stage_location

__all__ = [
    "HOUSE_SALES_SCHEMA",
    "PATIENT_RECORDS_SCHEMA",
    "PATIENT_SCORES_SCHEMA",
    "csv_export",
    "csv_scan",
    "current_version",
    "exact_csv_scan",
    "jdbc_scan",
    "jdbc_write",
    "new_version",
    "read_table",
    "read_stage_table",
    "replace_table",
    "stage_location",
]

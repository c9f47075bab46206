"""Readers for input tables and CSV exports, and writers for stages, reports, labels and running totals."""

"""Readers for inputs and writers for tables and reports."""

"""Readers and writers for input tables, raw API responses, stored tables and JDBC databases."""

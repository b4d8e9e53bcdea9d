"""Readers and writers for input tables, warehouse layers, the price source, JDBC and CSV."""

"""Intraday, multi-day and market-wide analytics on the raw and core layers."""

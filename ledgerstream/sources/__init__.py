"""Readers for landed log tables and log streams."""

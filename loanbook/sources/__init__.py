"""Readers, writers and streams for portfolio data."""

"""Warehouse tables: specifications, storage layout and write strategies."""

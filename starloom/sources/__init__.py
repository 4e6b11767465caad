"""Readers and writers for staged files, warehouse tables and intermediate results."""

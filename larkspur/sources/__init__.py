"""Readers for warehouse tables, staged files and nested documents."""

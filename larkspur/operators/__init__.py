"""Operators on DataFrames: written tables, change capture, tags, masking, loading and geometry."""

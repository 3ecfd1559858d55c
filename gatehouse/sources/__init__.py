"""Readers and writers for declared input tables, output tables and temporary storage."""

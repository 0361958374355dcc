"""Readers and writers for input folders, CSV reports, persisted tables and the SQL warehouse."""

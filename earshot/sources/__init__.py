"""Readers and writers for input tables, message streams and the tables that jobs maintain."""

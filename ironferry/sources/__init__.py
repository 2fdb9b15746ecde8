"""Readers for the input tables, configuration, folders of documents and binary extracts."""

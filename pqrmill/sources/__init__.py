"""Readers for stored tables, folders of text files, and the four input formats."""

"""Readers and connectors for raw tables, downloaded files, URLs and relational databases."""

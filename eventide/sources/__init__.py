"""Readers for tables, text files, landing folders and directory listings."""


"""Readers for the landed log and lookup files, and writers for every sink."""

"""Readers and writers for declared tables, text files, ordered exports and versioned tables."""

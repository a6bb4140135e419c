"""Readers and writers: tables, text files, reports and stored state."""

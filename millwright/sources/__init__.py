"""Readers and writers: tables, flat files, archives, databases and stored results."""

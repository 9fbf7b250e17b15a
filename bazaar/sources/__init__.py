"""Readers and writers: typed raw tables, CSV staging files, published versions."""

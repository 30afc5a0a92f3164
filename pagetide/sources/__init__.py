"""Readers and writers: landed tables, gzip dumps and the silver and gold stores."""

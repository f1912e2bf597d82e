"""Readers and writers: landed tables, workbook files, feed fetches, sinks."""

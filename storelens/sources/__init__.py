"""Readers and writers: shop tables, landed files, bus messages, warehouse."""

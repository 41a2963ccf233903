"""Readers and writers: landed tables, the responses table and the lakehouse layers."""

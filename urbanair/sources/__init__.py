"""Readers and writers for raw files, stored tables, collections and topics."""

"""Readers for export lines, stored tables and the message stream."""

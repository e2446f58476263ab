"""Readers with declared schemas, the validated reading table, roster parsing, and sinks."""

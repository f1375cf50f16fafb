"""Shared column expressions for type conversion, text processing, timestamps and averages."""

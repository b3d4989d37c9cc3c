"""Readers for stored tables and landed vendor responses."""

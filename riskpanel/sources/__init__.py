"""Readers for input tables and landing files, and writers for reports and stored tables."""

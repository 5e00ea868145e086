"""Readers and writers for landing CSV files, versioned tables and the shared workspace."""

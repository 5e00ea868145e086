"""Data quality and distribution reports on a full export, run before it is loaded."""

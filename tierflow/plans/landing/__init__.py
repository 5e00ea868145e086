"""Landing zone CSV files: pre-ingestion validation, typed loading and splitting an export by day."""

"""Reports on the Bronze (raw) layer, which retains every ingested batch and so supports historical queries."""

"""Gold layer: sales aggregates for dashboards."""

"""Order-line analytics on Spark in three tiers: raw (Bronze), clean (Silver) and aggregated (Gold)."""

__version__ = "0.1.0"

"""Reading the hub's tables with explicit schemas, tenant scans, and document landing."""

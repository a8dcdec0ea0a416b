"""Star-schema builders for the warehouse, lake and gated profiles, and analytics over logs."""

"""Storage layer: input tables, batch outputs, the registry and partitioned tables."""

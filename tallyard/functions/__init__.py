"""Column expressions for calendar arithmetic, strict value parsing and XML parsing."""

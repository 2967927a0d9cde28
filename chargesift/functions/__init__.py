"""Column expressions for field parsing, UTC time, exact monetary arithmetic and risk rules."""

"""Column expressions for parsing report fields and for spatial calculations."""

"""Column expressions for parsing exported strings, hashing keys and date arithmetic."""

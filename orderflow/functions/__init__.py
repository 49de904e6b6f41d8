"""Column expressions: rules, text renderings, wire format and time arithmetic."""

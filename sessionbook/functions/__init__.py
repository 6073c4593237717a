"""Column expressions and business rules defined as SQL expressions."""

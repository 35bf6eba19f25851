"""Column expressions for post text, timestamps and generic row operations."""

"""Column expressions for strings, monetary amounts, timestamps and source JSON values."""

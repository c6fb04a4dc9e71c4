"""Column expressions for cleaning, casting and parsing raw text."""

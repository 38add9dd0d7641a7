"""Column-level rules: cleaning, calendar parts, income bands and type inference."""

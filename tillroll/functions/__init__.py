"""Column expressions and domain constants shared by the shop reports."""

"""Column expressions that implement the row-level rules used by the operators."""

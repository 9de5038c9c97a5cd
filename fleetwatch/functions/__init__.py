"""Column expressions and the feature catalog shared by all operators."""

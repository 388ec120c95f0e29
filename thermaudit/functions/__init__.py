"""Column functions: grading rules, text and label expressions, formatting."""

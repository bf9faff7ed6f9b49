"""Column builders and small algorithms shared by the operators."""

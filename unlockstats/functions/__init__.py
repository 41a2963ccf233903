"""Column expressions shared by the operators: JSON payload reading and ordering."""

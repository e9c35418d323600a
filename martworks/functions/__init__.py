"""Column expressions shared by the operators. All are built-in functions; none calls Python."""

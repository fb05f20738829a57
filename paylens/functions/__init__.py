"""Column expressions shared by the operators: calendar arithmetic and risk flags."""

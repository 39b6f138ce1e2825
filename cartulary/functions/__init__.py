"""Column expressions shared by the operators: dates, names, JSON documents and messages."""

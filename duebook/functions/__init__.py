"""Column expressions shared by the operators: date arithmetic, money and business definitions."""

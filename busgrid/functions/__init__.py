"""Column expressions shared by the operators: geodesy, the map grid, text parsing and time."""

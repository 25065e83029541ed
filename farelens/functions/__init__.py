"""Column expressions shared by the operators: calendar, geography, tariff, statistics."""

"""Column expressions shared by the models: dates, keys, labels and CSV fields."""

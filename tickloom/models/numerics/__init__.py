"""The NumPy arithmetic that a task runs on one block of a series."""

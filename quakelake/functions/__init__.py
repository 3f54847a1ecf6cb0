"""Column expressions for times, places, positions, magnitudes and feed JSON."""

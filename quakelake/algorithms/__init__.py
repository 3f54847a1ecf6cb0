"""Skew-resistant algorithms that stay distributed when one key holds most of the rows."""

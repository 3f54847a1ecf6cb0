"""Statistical models trained on the event catalog."""

"""Machine learning models trained on engagement history."""

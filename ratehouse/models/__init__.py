"""Models trained on historical rates."""

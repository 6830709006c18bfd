"""Models trained on historical production line events."""

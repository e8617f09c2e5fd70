"""Models trained on stored history: personalized ranges, early warning and patient profiles."""

"""Models trained on transactions and analyst verdicts."""

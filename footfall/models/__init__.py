"""Models trained on the data lake, each with an evaluation report."""

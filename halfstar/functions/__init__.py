"""Column expressions for ratings, timestamps, titles and prediction errors."""

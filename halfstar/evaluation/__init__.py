"""Model evaluation, tuning and comparison on held-out ratings."""

"""Rating prediction models: additive effects, neighbourhood methods and low-rank factorisation."""

"""Training-data operators: near duplicates, leaks, tokens, toxicity, secrets, quality and more."""

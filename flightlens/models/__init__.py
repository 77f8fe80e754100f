"""Delay models: random forests, boosted trees, a Markov chain, blending and explainability."""

"""Models trained on user-title ratings: baselines, latent factors, genre preferences, clusters and a reranker."""

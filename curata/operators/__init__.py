"""DataFrame-to-DataFrame operators of the recommender, its logs and its metrics."""

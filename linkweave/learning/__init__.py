"""Models trained on the link graph, each evaluated on a 20% holdout set."""

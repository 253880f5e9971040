"""Jobs and reports assembled from the operators."""

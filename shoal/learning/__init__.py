"""Models that complement density-based segmentation: baselines, projections, rules and predictions."""

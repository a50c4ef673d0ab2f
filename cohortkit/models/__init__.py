"""Models for text classification, service history prediction and covariate-adjusted comparison."""

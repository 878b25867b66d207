"""Success metrics and outcome attribution."""

WITH pairs AS (FROM $pairwise_contrast) FROM $discoveries

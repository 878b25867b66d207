-- Each measured assignment with its first primary success.
FROM $first_success WHERE metric = 'PRIMARY'

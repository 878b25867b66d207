-- The rows of the newest snapshot.
FROM offer_snapshots WHERE effectdate = (SELECT max(effectdate) FROM offer_snapshots)

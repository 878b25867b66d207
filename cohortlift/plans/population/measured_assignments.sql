-- The assignments of the measured campaigns.
FROM $prepare_assignments WHERE mne IN (SELECT mne FROM $measured_campaigns)

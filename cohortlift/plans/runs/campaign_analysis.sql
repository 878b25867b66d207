FROM $all_campaigns_analysis WHERE mne = 'KWL'

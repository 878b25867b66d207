FROM $conversion_curves WHERE metric = 'SECONDARY'

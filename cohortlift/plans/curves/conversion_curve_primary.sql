FROM $conversion_curves WHERE metric = 'PRIMARY'

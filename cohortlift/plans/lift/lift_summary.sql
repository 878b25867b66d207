SELECT * EXCLUDE (window_days) FROM $lift_curve WHERE day = window_days

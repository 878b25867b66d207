FROM $conversion_curves UNION ALL FROM $email_sent_curve UNION ALL FROM $email_response_curves

SELECT report, period_start, key, total FROM saved_totals

SELECT key AS country, revenue FROM csv_totals WHERE report = 'sales'

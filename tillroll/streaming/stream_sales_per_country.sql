SELECT key AS country, revenue, line_count FROM csv_totals WHERE report = 'sales'

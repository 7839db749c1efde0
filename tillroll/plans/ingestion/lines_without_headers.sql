SELECT file_id, line_no, line_text FROM invoice_csv WHERE line_text NOT LIKE 'InvoiceNo%'

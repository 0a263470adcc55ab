SELECT * FROM {{scan_attachments}} WHERE attachment_id <> '' AND lower(right(filename, 4)) IN ('.zip', '.csv')

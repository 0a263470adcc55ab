-- Messages from the report sender with an attached file.
SELECT *
FROM mail_messages
WHERE sender = 'reports@vendor.example' AND len([1 FOR entry IN attachments IF entry.filename <> '']) > 0

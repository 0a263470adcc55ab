SELECT
  thread_id, count(*) AS matching_messages,
  (SELECT count(*) FROM mail_messages every WHERE every.thread_id = mail.thread_id) AS message_count,
  max(received_at) AS last_received_at
FROM {{report_mail}} mail
WHERE received_at >= TIMESTAMPTZ '2024-01-30 00:00:00+00'
GROUP BY thread_id

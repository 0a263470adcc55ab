SELECT
  thread_id, message_id, message_pos, received_at,
  [header.value FOR header IN headers IF header.name = 'Subject'][1] AS subject,
  (generate_subscripts(attachments, 1) - 1)::INT AS entry_pos,
  unnest(attachments).filename AS filename,
  unnest(attachments).attachment_id AS attachment_id
FROM mail_messages

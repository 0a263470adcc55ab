SELECT thread_id, row_number() OVER (ORDER BY last_received_at DESC, thread_id)::INT AS position, last_received_at
FROM {{find_report_threads}}
QUALIFY position <= 10

SELECT raw.* FROM {{checked_records}} WHERE qualifies

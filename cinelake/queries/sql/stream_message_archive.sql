SELECT msg_offset, sent_at::DATE AS sent_date, sent_at, key, value FROM message_objects

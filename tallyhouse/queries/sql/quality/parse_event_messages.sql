SELECT * EXCLUDE received_at FROM (${usable_messages})
UNION ALL BY NAME
SELECT message_offset, reason FROM (${decoded_messages}) WHERE reason NOTNULL

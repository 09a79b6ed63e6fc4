SELECT msg_id, received_at, value FROM admission WHERE reason IS DISTINCT FROM 'ping'

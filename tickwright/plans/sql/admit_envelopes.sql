SELECT msg_id, received_at, value, reason IS NULL AS admitted, reason FROM admission

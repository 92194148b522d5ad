WITH {{operators/message_entries}}, {{operators/accepted_cells}}
SELECT msg_partition, msg_offset, if(keys IS NULL, 'not_an_object', 'missing_keys') AS reason,
    missing_keys, msg_value
FROM verdicts WHERE keys IS NULL OR missing_keys <> []

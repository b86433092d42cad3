SELECT table_name, id, count(*) AS changes, count(*) - count(msg_key) AS without_key,
    count(msg_key) FILTER (try(decode(msg_key) ->> key_field) IS DISTINCT FROM id) AS wrong_key,
    count(DISTINCT partition_no) AS partitions
FROM log_records WHERE kind = 'change' GROUP BY table_name, id HAVING without_key + wrong_key + partitions > 1

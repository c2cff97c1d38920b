-- One row per (partition_no, msg_offset) of the sensor archive.
SELECT DISTINCT record_id, partition_no, msg_offset, msg_key, payload, timezone('UTC', logged_at) AS logged_at FROM sensor_feed

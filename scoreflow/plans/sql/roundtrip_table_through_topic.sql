SELECT md5(event_id::VARCHAR) AS event_key, * FROM events

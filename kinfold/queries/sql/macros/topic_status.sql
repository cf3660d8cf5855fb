CASE json_extract_string(preferences, '$.topics.topic_' || $x)
    WHEN 'true' THEN 'subscribed' WHEN 'false' THEN 'unsubscribed' ELSE 'unknown' END

-- Every valid floor and work-order message, once.
WITH messages AS (
    SELECT DISTINCT *, if(json_valid(payload), payload, NULL) AS body, string_split(payload, '|') AS parts
    FROM delay_feed
), fields AS (
    SELECT message_id, source_system, received_at, body ->> 'delay_id' AS delay_id, body ->> 'batch_id' AS lot,
           body ->> 'step' AS operation, body ->> 'delay_start' AS stated_time,
           if(json_type(body, 'delay_minutes') LIKE '%BIGINT', try_cast(body ->> 'delay_minutes' AS BIGINT), NULL)
               AS delay_minutes,
           body ->> 'note' AS note
    FROM messages
    WHERE source_system = 'floor'
    UNION ALL
    SELECT message_id, source_system, received_at, parts[1], parts[2], parts[3], parts[4],
           round(try_cast(parts[5] AS DECIMAL(30, 15)) * 60)::BIGINT, parts[6]
    FROM messages
    WHERE source_system = 'erp' AND len(parts) = 6
)
SELECT source_system, delay_id, upper(trim(lot, ' ')) AS batch_id, replace(upper(operation), ' ', '_') AS step,
       try_strptime(stated_time, '%Y-%m-%d %H:%M:%S') - to_minutes(if(source_system = 'erp', delay_minutes, 0))
           AS delay_start,
       delay_minutes, nullif(note, '') AS note, message_id, received_at
FROM fields
WHERE delay_id <> '' AND batch_id <> '' AND step IN ('STAGE_A', 'STAGE_B', 'STAGE_C') AND delay_minutes >= 0
  AND regexp_full_match(stated_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND delay_start IS NOT NULL

-- Delays whose latest valid entry gives a code.
WITH entries AS (
    SELECT message_id, received_at, body ->> 'delay_id' AS delay_id,
           upper(trim(body ->> 'reason_code', ' ')) AS reason_code
    FROM (SELECT *, if(json_valid(payload), payload, NULL) AS body FROM delay_feed WHERE source_system = 'entry')
), deciding AS (
    SELECT *
    FROM entries
    WHERE reason_code IS NULL
       OR reason_code IN ('EQUIPMENT', 'MATERIAL', 'STAFFING', 'QUALITY', 'AUTOMATION', 'UTILITIES')
    QUALIFY row_number() OVER (PARTITION BY delay_id ORDER BY received_at DESC, message_id DESC) = 1
)
SELECT source_system, delay_id, batch_id, step, delay_minutes, reason_code, received_at AS entered_at
FROM delay_unification JOIN deciding USING (delay_id)
WHERE reason_code IS NOT NULL

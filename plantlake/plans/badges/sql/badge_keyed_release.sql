-- Each person's rows in both products, under HMAC-SHA-256 tokens made with each of the two trial secrets.
WITH used AS (
    SELECT anon_employee_key, NULL AS card_number, count(*) AS sessions, 0 AS points
    FROM badge_activity_sessions
    GROUP BY 1
    UNION ALL
    SELECT anon_employee_key, card_number, 0, count(*) FROM badge_pathing_points GROUP BY 1, 2
), padded AS (
    SELECT *, encode(rpad(['trial-secret-one', 'trial-secret-two'][key_version], 64, chr(0)))::BIT AS bits,
           xor(bits, encode(repeat(chr(54), 64))::BIT)::BLOB AS inner_pad,
           xor(bits, encode(repeat(chr(92), 64))::BIT)::BLOB AS outer_pad
    FROM (SELECT *, unnest([1, 2]) AS key_version FROM used)
), tokens AS (
    SELECT key_version, sessions, points,
           upper(sha256(outer_pad || unhex(sha256(inner_pad || encode('person:' || anon_employee_key))))) AS person,
           upper(sha256(outer_pad || unhex(sha256(inner_pad || encode('card:' || card_number))))) AS card
    FROM padded
)
SELECT key_version, person AS person_token, sum(sessions)::BIGINT AS session_count, sum(points)::BIGINT AS point_count,
       count(DISTINCT card) AS card_count, min(card) AS min_card_token
FROM tokens
GROUP BY ALL

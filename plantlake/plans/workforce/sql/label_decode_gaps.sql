-- Label ids in use that give no English text.
WITH used AS (
    SELECT unnest(['training_item_title', 'certification_title', 'certification_description', 'completion_status'])
               AS field,
           unnest([training_title_key, certification_title_key, certification_description_key, completion_status_id])
               AS label_id
    FROM current_records LEFT JOIN certification_catalog USING (certification_id)
    WHERE in_scope
)
SELECT field, label_id,
       CASE WHEN count(locale) = 0 THEN 'absent' WHEN NOT bool_or(locale = 'English') THEN 'other_locale_only'
            ELSE 'empty' END AS problem,
       affected_rows, count(*) FILTER (locale <> 'English') AS other_locales
FROM (SELECT *, count(*) AS affected_rows FROM used WHERE label_id IS NOT NULL GROUP BY ALL)
LEFT JOIN reference_label_lookup USING (label_id)
GROUP BY field, label_id, affected_rows
HAVING count(*) FILTER (locale = 'English' AND trim(label_value, ' ') <> '') = 0

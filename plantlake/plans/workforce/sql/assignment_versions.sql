-- Every version that could become a record, fully derived. A lower precedence wins within any grain.
WITH map_entries AS (
    SELECT certification_id, unnest(training_map, recursive := true), generate_subscripts(training_map, 1) AS place
    FROM certification_catalog
), intervals AS (
    SELECT certification_id, training_item_type, training_item_id, revision_date,
           first(renewal_interval ORDER BY place) AS renewal_interval
    FROM map_entries
    GROUP BY ALL
), finalized AS (
    SELECT * EXCLUDE (due_at), max(due_at) AS final_due_at FROM learning_compliance_events GROUP BY ALL
), joined AS (
    SELECT *, try_cast(revision_number AS DOUBLE) AS revision_number_numeric,
           try_cast(renewal_interval AS DECIMAL(30, 15)) AS span,
           if(span > 0 AND span < 1000000, round(span * if(span < 10, 365, 1)), NULL)::INT AS renewal_days,
           completed_at + renewal_days AS renewal_due_at,
           if(completed_at IS NULL, due_at, final_due_at) AS training_due_at,
           coalesce(site_code NOT LIKE 'REGION_EXCLUDED_%', false) AS in_scope, DATE '2026-04-15' AS today
    FROM all_assignments
    JOIN employee_profile USING (employee_id)
    JOIN training_item_catalog USING (training_item_type, training_item_id, revision_date)
    LEFT JOIN intervals USING (certification_id, training_item_type, training_item_id, revision_date)
    LEFT JOIN finalized USING (employee_id, training_item_type, training_item_id, revision_date,
                               assignment_type, assigned_at, completed_at, completion_status_id)
    WHERE assigned_by_type <> 'USER'
)
SELECT *, strftime(renewal_due_at, '%b %d, %Y, 12:00 AM') AS renewal_due_display,
       if(completed_at IS NULL, if(training_due_at <= today, 'Overdue', 'Assigned'),
          if(completed_at > training_due_at, 'Completed Late', 'Completed on time')) AS source_system_compliance_status,
       CASE WHEN renewal_due_at < today THEN 'Renewal Overdue'
            WHEN renewal_due_at <= today + 90 THEN 'Qualified - Renewal Due Soon'
            WHEN completed_at IS NOT NULL THEN 'Qualified'
            WHEN training_due_at <= today THEN 'Overdue'
            ELSE 'Assigned - Not Yet Qualified' END AS normalized_compliance_status,
       (if(completed_at IS NULL, training_due_at, renewal_due_at) - today)::INT AS days_until_due,
       CASE WHEN renewal_due_at <= today + 90 THEN renewal_due_at
            WHEN completed_at IS NULL AND renewal_days IS NULL THEN training_due_at END AS assignment_due_date_display,
       normalized_compliance_status LIKE 'Qualified%' AS is_qualified,
       normalized_compliance_status LIKE '%Overdue' AS is_overdue,
       row_number() OVER (
           PARTITION BY employee_id, certification_id, training_item_id
           ORDER BY coalesce(revision_number_numeric, -1) DESC, revision_date DESC, updated_at DESC NULLS LAST,
                    training_item_type DESC, assigned_by_type DESC, assigned_by_user DESC NULLS LAST,
                    assigned_at DESC NULLS LAST, due_at DESC NULLS LAST, completion_status_id DESC NULLS LAST,
                    completed_at DESC NULLS LAST, assignment_type DESC NULLS LAST) AS precedence
FROM joined

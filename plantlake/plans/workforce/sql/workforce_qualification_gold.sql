-- In-scope records with labels, attributes and names.
WITH english AS (
    SELECT label_id, label_value FROM reference_label_lookup WHERE locale = 'English'
), attributes AS (
    PIVOT (SELECT employee_id, 'employee_attribute_' || attribute_number AS slot, attribute_value
           FROM (SELECT employee_id, unnest(custom_attributes, recursive := true) FROM employee_profile))
    ON slot IN ('employee_attribute_10', 'employee_attribute_20', 'employee_attribute_30', 'employee_attribute_40',
                'employee_attribute_50', 'employee_attribute_60', 'employee_attribute_70')
    USING max(attribute_value)
)
SELECT employee_id, site_code, job_title, training_item_type, training_item_id, revision_number,
       revision_number_numeric, revision_date,
       (SELECT label_value FROM english WHERE label_id = training_title_key) AS training_item_title,
       certification_id, certification_title_key,
       coalesce((SELECT label_value FROM english WHERE label_id = certification_title_key), 'Missing')
           AS certification_title,
       coalesce((SELECT label_value FROM english WHERE label_id = certification_description_key), 'Missing')
           AS certification_description,
       assigned_at, training_due_at, completed_at, renewal_due_at, renewal_due_display, assignment_due_date_display,
       (SELECT label_value FROM english WHERE label_id = completion_status_id) AS completion_status,
       source_system_compliance_status, normalized_compliance_status, days_until_due,
       assigned_by_type, assigned_by_user, assignment_method, assignment_method_group,
       attributes.* EXCLUDE (employee_id),
       coalesce(w.employee_name, 'Missing') AS employee_name, coalesce(w.manager_name, 'Missing') AS manager_name,
       split_part(coalesce(w.employee_name, 'Missing'), ' ', -1) AS employee_last_name,
       trim(split_part(coalesce(w.manager_name, 'Missing'), ',', 1), ' ') AS manager_last_name
FROM current_records
LEFT JOIN certification_catalog USING (certification_id)
LEFT JOIN attributes USING (employee_id)
LEFT JOIN worker_directory w USING (employee_id)
WHERE in_scope

-- Status counts at seven levels.
SELECT rollup_level, if(rollup_level LIKE 'site%', site_code, NULL) AS site_code,
       if(rollup_level LIKE '%job', job_title, NULL) AS job_title,
       if(rollup_level = 'certification', certification_id, NULL) AS certification_id,
       if(rollup_level = 'item', training_item_id, NULL) AS training_item_id,
       if(rollup_level = 'department', employee_attribute_10, NULL) AS employee_attribute_10,
       count(*) AS row_count, count(DISTINCT employee_id) AS employee_count,
       count(*) FILTER (status = 'Qualified') AS qualified, count(*) FILTER (status LIKE '%Soon') AS renewal_due_soon,
       count(*) FILTER (status LIKE 'Assigned%') AS not_yet_qualified, count(*) FILTER (status = 'Overdue') AS overdue,
       count(*) FILTER (status = 'Renewal Overdue') AS renewal_overdue
FROM (
    SELECT *, normalized_compliance_status AS status,
           unnest(['site', 'job', 'site_job', 'certification', 'item', 'department', 'total']) AS rollup_level
    FROM workforce_qualification_gold
)
GROUP BY 1, 2, 3, 4, 5, 6

-- Records built without the active filter, beside the real ones.
SELECT v.site_code, count(r.employee_id) AS gold_rows, count(*) FILTER (r.is_overdue) AS gold_overdue,
       count(*) AS unfiltered_rows, count(*) FILTER (v.is_overdue) AS unfiltered_overdue,
       count(*) FILTER (v.is_overdue AND r.is_overdue IS NOT true) AS phantom_overdue
FROM assignment_versions v
LEFT JOIN current_records r
  ON r.employee_id = v.employee_id AND r.training_item_id = v.training_item_id
 AND r.certification_id IS NOT DISTINCT FROM v.certification_id
WHERE v.precedence = 1 AND v.in_scope
GROUP BY 1

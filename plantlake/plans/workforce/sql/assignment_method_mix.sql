-- Active assignments by who or what made them.
SELECT assignment_method_group, assignment_method, count(*) AS assignment_count,
       count(certification_id) AS certification_rows, count(DISTINCT employee_id) AS employee_count
FROM all_assignments
WHERE active
GROUP BY ALL

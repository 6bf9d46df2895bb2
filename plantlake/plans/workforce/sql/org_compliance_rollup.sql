-- Every worker paired with each manager above them, then totalled per manager.
WITH RECURSIVE reports AS (
    SELECT w.employee_id AS worker, max(m.employee_id) AS boss
    FROM worker_directory w JOIN worker_directory m ON m.work_email = w.manager_email
    GROUP BY 1
), above(worker, leader, seen) AS (
    SELECT worker, boss, [worker] FROM reports WHERE boss <> worker
    UNION ALL
    SELECT above.worker, boss, list_append(seen, leader)
    FROM above JOIN reports ON reports.worker = leader
    WHERE boss <> leader AND NOT list_contains(seen, boss)
), own AS (
    SELECT employee_id AS worker, count(*) AS records, count(*) FILTER (is_overdue) AS late
    FROM current_records
    WHERE in_scope
    GROUP BY 1
)
SELECT leader AS employee_id, count(*) AS org_size, count(*) FILTER (len(seen) = 1) AS direct_reports,
       max(len(seen))::INT AS depth, coalesce(sum(records), 0)::BIGINT AS org_rows,
       coalesce(sum(late), 0)::BIGINT AS overdue_rows, count(*) FILTER (late > 0) AS employees_overdue
FROM above LEFT JOIN own USING (worker)
GROUP BY 1

-- Once the feed is consumed: the periods in which a worker's names stayed the same.
SELECT employee_id, record_time AS valid_from,
       lead(record_time) OVER (PARTITION BY employee_id ORDER BY record_time) AS valid_to, employee_name, manager_name
FROM (
    SELECT * FROM worker_records
    QUALIFY [employee_name, manager_name] IS DISTINCT FROM
            lag([employee_name, manager_name]) OVER (PARTITION BY employee_id ORDER BY record_time)
)

-- The rows of both assignment tables, with how each was assigned.
SELECT *,
       CASE WHEN assigned_by_type IN ('MANAGER', 'ADMIN', 'USER') THEN assigned_by_type
            WHEN assigned_by_type = 'SYSTEM' AND assigned_by_user IN ('CONNECTOR', 'ASSIGNMENT_PROFILE')
            THEN assigned_by_user ELSE 'UNKNOWN' END AS assignment_method_group,
       coalesce(MAP {'CONNECTOR': 'Connector', 'ASSIGNMENT_PROFILE': 'Assignment Profile'}[assignment_method_group],
                MAP {'MANAGER': 'Manager: ', 'ADMIN': 'Admin: ', 'USER': 'User: '}[assignment_method_group]
                    || string_split(assigned_by_user, ',')[1],
                'Assigned - Unknown Source') AS assignment_method
FROM (
    SELECT *, true AS active FROM employee_training_assignment
    UNION ALL BY NAME
    SELECT * EXCLUDE (renewal_interval), coalesce(active_flag = 'Y', false) AS active
    FROM employee_certification_assignment
)

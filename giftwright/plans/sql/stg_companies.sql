SELECT company_id, name AS company_name, READ_INTEGER(employee_count) AS employee_count,
    lower(industry) AS industry, READ_TIME(created_at) AS company_created_at,
    lower(plan_type) AS plan_type
FROM companies

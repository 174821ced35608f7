SELECT * FROM {{ payroll }}

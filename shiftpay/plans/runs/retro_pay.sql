WITH new_days AS {{ corrected_days }}
SELECT * FROM {{ wage_differences }}

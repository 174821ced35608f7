SELECT * EXCLUDE (shift_case) FROM {{ classify_shift }}

SELECT entry_id, shift_q FROM {{ parse_shift_times }}

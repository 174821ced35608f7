-- The priced person-days of `shifts` under the standard rules, per `pay_run`.
WITH governed_shifts AS (SELECT * FROM shifts LEFT JOIN {{ standard_terms }} ON true)
SELECT * FROM {{ governed_days }}

-- The terms of every policy, and the standard terms under a null ID.
SELECT * FROM pay_policies
UNION ALL BY NAME
SELECT * FROM {{ standard_terms }}

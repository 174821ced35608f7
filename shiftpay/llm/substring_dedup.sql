WITH contents AS (
    SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents
), bytes AS (
    SELECT doc_id, place, hex(data[place:place]) AS digits,
        if(place + 399 <= octet_length(data), md5_number(data[place:place + 399]), NULL) AS digest
    FROM (SELECT *, unnest(generate_series(1, octet_length(data))) AS place FROM contents)
), starts AS (
    SELECT *, count(digest) OVER (PARTITION BY digest) > 1 AS repeated FROM bytes
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 399 PRECEDING) AS removed
    FROM starts
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
), words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM documents)
), passages AS (
    SELECT doc_id, place,
        if(count(*) OVER ahead = 51, md5_number(string_agg(word, ' ') OVER ahead), NULL) AS digest
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 50 FOLLOWING)
), passage_starts AS (
    SELECT *, count(digest) OVER (PARTITION BY digest) > 1 AS repeated FROM passages
), covered_words AS (
    SELECT doc_id FROM passage_starts
    QUALIFY bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 50 PRECEDING)
), word_counts AS (
    SELECT doc_id, count(*) AS n_words FROM covered_words GROUP BY doc_id
)
SELECT doc_id,
    count(place) AS n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(digits, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256,
    coalesce(max(n_words), 0) AS n_repeated_words
FROM contents
LEFT JOIN word_counts USING (doc_id)
LEFT JOIN runs USING (doc_id)
GROUP BY doc_id

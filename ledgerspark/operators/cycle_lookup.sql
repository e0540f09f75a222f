-- Audit cycle of each row of lookup_keys(rid, book_id, account), which the
-- including statement defines: fixed prefixes, upper bound excluded, single-range cycles ignored.
WITH ranges AS ({{cycle_ranges}}),
markers AS (SELECT book_id, marker, min(seq) AS seq FROM ranges WHERE marker IS NOT NULL GROUP BY book_id, marker),
keyed AS (
    SELECT k.*, CASE WHEN regexp_full_match(k.account, '[0-9]+')
                     THEN TRY_CAST(rpad(k.account, CAST(greatest(length(k.account), 8) AS INTEGER), '0') AS BIGINT) END AS n
    FROM lookup_keys k
),
aux AS (
    SELECT k.rid, m.seq
    FROM keyed k LEFT JOIN books b ON b.book_id = k.book_id
    JOIN markers m ON m.book_id = k.book_id AND m.marker = CASE substr(k.account, 1, 1) WHEN '0' THEN 'F' WHEN '9' THEN 'C' END
    WHERE substr(k.account, 1, 1) IN ('0', '9')
),
gen AS (
    SELECT k.rid, max(r.seq) AS seq
    FROM keyed k JOIN ranges r ON r.book_id = k.book_id AND r.lo IS NOT NULL AND r.range_count >= 2
                               AND k.n >= r.lo AND k.n < r.hi
    WHERE substr(k.account, 1, 1) NOT IN ('0', '9')
    GROUP BY k.rid
),
found AS (SELECT * FROM aux UNION ALL SELECT * FROM gen)
SELECT k.rid, k.book_id, k.account, c.cycle, c.cycle_label, c.last_attachment
FROM lookup_keys k LEFT JOIN found f ON f.rid = k.rid LEFT JOIN cycles c ON c.seq = f.seq

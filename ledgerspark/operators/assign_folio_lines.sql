-- Journal line numbers: last used line plus ten per accepted posting.
WITH p AS ({{prepared_postings}}),
last_lines AS (SELECT book_id, journal, period, max(folio_line) AS m FROM entries GROUP BY book_id, journal, period)
SELECT p.seq, p.book_id, p.journal, p.period,
       CAST(coalesce(l.m, 0) + 10 * row_number() OVER (PARTITION BY p.book_id, p.journal, p.period ORDER BY p.seq) AS BIGINT) AS folio_line
FROM p LEFT JOIN last_lines l ON l.book_id = p.book_id AND l.journal = p.journal AND l.period = p.period

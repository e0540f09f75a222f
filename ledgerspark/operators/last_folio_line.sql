-- Highest line of each (book, journal, month) a posting batch targets.
WITH requests AS (
    SELECT DISTINCT book_id, journal, CAST(date_trunc('month', entry_date) AS DATE) AS period FROM postings
)
SELECT r.book_id, r.journal, r.period, CAST(coalesce(max(e.folio_line), 0) AS BIGINT) AS last_line
FROM requests r LEFT JOIN entries e ON e.book_id = r.book_id AND e.journal = r.journal AND e.period = r.period
GROUP BY r.book_id, r.journal, r.period

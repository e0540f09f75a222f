-- Effective centre of each posting: its own unless null or '', else the default.
SELECT p.seq, p.book_id, p.account,
       CASE WHEN p.centre IS NOT NULL AND p.centre <> '' THEN p.centre ELSE coalesce(d.centre, '') END AS centre
FROM postings p LEFT JOIN ({{default_cost_centres}}) d ON d.book_id = p.book_id AND d.account = p.account

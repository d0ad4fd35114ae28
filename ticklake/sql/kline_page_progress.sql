SELECT fetch_id, page_no, n_bars, new_bars, last_start, next_cursor,
  lst IS NULL OR n_bars = 0 OR new_bars = 0 OR coalesce(last_start < cursor, false) OR coalesce(next_cursor >= hi, false) AS ends
FROM (
  SELECT p.fetch_id, p.page_no, p.lst, CAST(coalesce(len(p.lst), 0) AS INTEGER) AS n_bars,
    CAST(coalesce(n.n, 0) AS INTEGER) AS new_bars, l.last_start, l.last_start + 1 AS next_cursor,
    epoch_ms(CAST(p.unit_month + INTERVAL 1 MONTH AS TIMESTAMP)) AS hi,
    CASE WHEN p.page_no = 0 THEN epoch_ms(CAST(p.unit_month AS TIMESTAMP))
         ELSE lag(l.last_start + 1) OVER (PARTITION BY p.fetch_id ORDER BY p.page_no) END AS cursor
  FROM k_pages p
  LEFT JOIN (SELECT fetch_id, page_no, max(s) AS last_start FROM pp_starts GROUP BY ALL) l USING (fetch_id, page_no)
  LEFT JOIN (SELECT fetch_id, page_no, count(*) AS n
             FROM (SELECT fetch_id, s, min(page_no) AS page_no FROM pp_starts WHERE s >= lo AND s < hi GROUP BY fetch_id, s)
             GROUP BY ALL) n USING (fetch_id, page_no))

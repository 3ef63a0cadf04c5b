WITH fans AS (
  SELECT listener_id, artist_id FROM clean_plays WHERE artist_id IS NOT NULL
  GROUP BY listener_id, artist_id HAVING count(*) >= 3
), reach AS (
  SELECT artist_id, count(*) AS listeners FROM fans GROUP BY artist_id
), shared AS (
  SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS shared_listeners
  FROM fans a JOIN fans b ON a.listener_id = b.listener_id AND a.artist_id < b.artist_id
  GROUP BY ALL HAVING count(*) >= 5
)
SELECT s.artist_a, s.artist_b, s.shared_listeners, ra.listeners AS listeners_a, rb.listeners AS listeners_b,
       s.shared_listeners / (ra.listeners + rb.listeners - s.shared_listeners) AS jaccard
FROM shared s JOIN reach ra ON ra.artist_id = s.artist_a JOIN reach rb ON rb.artist_id = s.artist_b

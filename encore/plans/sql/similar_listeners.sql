WITH fans AS (
  SELECT listener_id, artist_id FROM clean_plays WHERE artist_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
), sizes AS (
  SELECT listener_id, count(*) AS n FROM fans GROUP BY ALL
), pairs AS (
  SELECT a.listener_id, b.listener_id AS other_listener_id, count(*) AS shared_artists
  FROM fans a JOIN fans b ON a.artist_id = b.artist_id AND a.listener_id <> b.listener_id GROUP BY ALL
), scored AS (
  SELECT p.*, shared_artists / (x.n + y.n - shared_artists) AS jaccard
  FROM pairs p JOIN sizes x ON x.listener_id = p.listener_id JOIN sizes y ON y.listener_id = p.other_listener_id
)
SELECT listener_id, rank, other_listener_id, shared_artists, jaccard
FROM (SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY jaccard DESC, shared_artists DESC, other_listener_id) AS rank FROM scored)
WHERE rank <= 5

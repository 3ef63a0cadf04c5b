WITH counts AS (
  SELECT listener_id, artist_id, count(*) AS n FROM clean_plays WHERE artist_id IS NOT NULL GROUP BY ALL
), fans AS (
  SELECT listener_id, artist_id FROM counts WHERE n >= 3
), reach AS (
  SELECT artist_id, count(*) AS fans FROM fans GROUP BY ALL
), pairs AS (
  SELECT a.artist_id AS liked, b.artist_id, count(*) AS shared
  FROM fans a JOIN fans b ON a.listener_id = b.listener_id AND a.artist_id <> b.artist_id
  GROUP BY ALL HAVING count(*) >= 5
), scored AS (
  SELECT p.liked, p.artist_id, p.shared / (x.fans + y.fans - p.shared) AS jaccard
  FROM pairs p JOIN reach x ON x.artist_id = p.liked JOIN reach y ON y.artist_id = p.artist_id
), candidates AS (
  SELECT f.listener_id, s.artist_id, s.jaccard, s.liked,
         row_number() OVER (PARTITION BY f.listener_id, s.artist_id ORDER BY s.jaccard DESC, s.liked) AS k
  FROM fans f JOIN scored s ON s.liked = f.artist_id
  WHERE NOT EXISTS (SELECT 1 FROM counts c WHERE c.listener_id = f.listener_id AND c.artist_id = s.artist_id)
)
SELECT listener_id, rank, r.artist_id, n.artist, score, because_artist_id
FROM (SELECT listener_id, row_number() OVER (PARTITION BY listener_id ORDER BY jaccard DESC, artist_id) AS rank,
             artist_id, jaccard AS score, liked AS because_artist_id FROM candidates WHERE k = 1) r
JOIN (SELECT artist_id, min(artist) AS artist FROM clean_plays GROUP BY ALL) n ON n.artist_id = r.artist_id
WHERE rank <= 10

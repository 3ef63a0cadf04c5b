SELECT *, strftime(played_at, '%Y-%m') AS played_month FROM clean_plays

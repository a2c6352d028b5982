WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY feed) AS pictures
    FROM (SELECT DISTINCT feed, profile, hash FROM sound_records WHERE feed IS NOT NULL)
)
SELECT a.feed AS feed_a, b.feed AS feed_b, a.pictures AS pictures_a, b.pictures AS pictures_b,
       count(*) AS shared, count(*) / (a.pictures + b.pictures - count(*)) AS jaccard
FROM holdings a JOIN holdings b USING (profile, hash)
WHERE a.feed < b.feed
GROUP BY a.feed, b.feed, a.pictures, b.pictures

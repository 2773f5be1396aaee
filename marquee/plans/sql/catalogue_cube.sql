WITH
titles AS (
    SELECT DISTINCT tconst, nullif(nullif(titleType, ''), '\N') AS titleType,
           CASE WHEN regexp_full_match(startYear, '-?[0-9]{1,9}') THEN CAST(floor(CAST(startYear AS INTEGER) / 10) * 10 AS INTEGER) END AS decade,
           list_filter(list_distinct(string_split(nullif(genres, '\N'), ',')), lambda g: g <> '') AS genres
    FROM title_basics
    WHERE tconst <> 'tconst'
),
rated AS (
    SELECT DISTINCT tconst, CAST(round(TRY_CAST(averageRating AS DECIMAL(38, 18)), 1) AS DECIMAL(3, 1)) AS rating, CAST(numVotes AS BIGINT) AS votes
    FROM title_ratings
    WHERE regexp_full_match(averageRating, '[0-9]+([.][0-9]+)?') AND TRY_CAST(averageRating AS DECIMAL(38, 18)) < 99.95
      AND regexp_full_match(numVotes, '-?[0-9]{1,9}')
),
joined AS (
    SELECT t.*, r.rating, r.votes FROM titles t LEFT JOIN rated r USING (tconst)
),
groups AS (
    SELECT grouping(titleType) = 0 AS by_type, grouping(decade) = 0 AS by_decade, false AS by_genre, titleType, decade, NULL AS genre,
           count(*) AS titles, count(votes) AS rated, sum(votes) AS votes, sum(CAST(rating * 10 AS HUGEINT) * votes) AS weighted
    FROM joined GROUP BY CUBE (titleType, decade)
    UNION ALL
    SELECT grouping(titleType) = 0, grouping(decade) = 0, true, titleType, decade, genre,
           count(*), count(votes), sum(votes), sum(CAST(rating * 10 AS HUGEINT) * votes)
    FROM (SELECT titleType, decade, rating, votes, unnest(CASE WHEN len(genres) > 0 THEN genres ELSE [NULL] END) AS genre FROM joined)
    GROUP BY GROUPING SETS ((genre, titleType, decade), (genre, titleType), (genre, decade), (genre))
)
SELECT by_type, by_decade, by_genre, titleType, decade, genre, titles, rated, CAST(coalesce(votes, 0) AS BIGINT) AS votes,
       CASE WHEN votes <> 0 THEN CAST(weighted AS DOUBLE) / (CAST(votes AS DOUBLE) * 10.0) END AS weighted_avg
FROM groups

WITH
tr AS (
    -- ratings, lenient reading: rounded half up to one decimal, null at 100 or more
    SELECT DISTINCT
        CASE WHEN tconst IN ('', '\N') THEN NULL ELSE tconst END AS tconst,
        CASE WHEN regexp_full_match(averageRating, '[0-9]+([.][0-9]+)?') AND TRY_CAST(averageRating AS DECIMAL(38, 18)) < 99.95
             THEN CAST(round(TRY_CAST(averageRating AS DECIMAL(38, 18)), 1) AS DECIMAL(3, 1)) END AS averageRating,
        CASE WHEN regexp_full_match(numVotes, '-?[0-9]{1,9}') THEN CAST(numVotes AS INTEGER) END AS numVotes
    FROM title_ratings
    WHERE tconst <> 'tconst'
),
tc AS (
    -- crew, lenient reading
    SELECT DISTINCT
        CASE WHEN tconst IN ('', '\N') THEN NULL ELSE tconst END AS tconst,
        CASE WHEN directors IN ('', '\N') THEN NULL ELSE list_filter(string_split(directors, ','), lambda x: x <> '') END AS directors,
        CASE WHEN writers IN ('', '\N') THEN NULL ELSE list_filter(string_split(writers, ','), lambda x: x <> '') END AS writers
    FROM title_crew
    WHERE tconst <> 'tconst'
),
qualifying AS (
    SELECT tconst, averageRating, numVotes FROM tr WHERE numVotes >= 10000 AND averageRating > 8.5
),
credits AS (
    SELECT c.tconst, unnest(c.directors) AS nconst,
           CAST(generate_subscripts(c.directors, 1) AS INTEGER) AS position,
           q.averageRating, q.numVotes
    FROM tc c
    JOIN qualifying q ON q.tconst = c.tconst
),
stats AS (
    SELECT nconst, count(*) AS credits,
           CAST(sum(CAST(averageRating * 10 AS BIGINT)) AS DOUBLE) / (CAST(count(*) AS DOUBLE) * 10.0) AS avg_rating
    FROM credits
    GROUP BY nconst
)
SELECT nconst, credits, avg_rating FROM stats

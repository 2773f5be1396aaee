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
qualifying AS (
    SELECT tconst, averageRating, numVotes FROM tr WHERE numVotes >= 10000 AND averageRating > 8.5
)
SELECT tconst, averageRating, numVotes FROM qualifying
